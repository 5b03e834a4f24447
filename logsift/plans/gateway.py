"""Gateway access-log reports: kinds, fields, call patterns, errors, TCP targets.

All fields come from column expressions (:mod:`logsift.functions.gateway`),
so these jobs are scans plus one aggregate each; aggregates combine map-side
before their shuffle, and only aggregated rows are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.gateway import DURATION, HTTP, TCP, gateway_kind, normalize_path
from logsift.operators.metrics import percentiles
from logsift.operators.ranking import global_rank, top_k, with_share
from logsift.plans.common import (
    SQL_DIGIT,
    SQL_NON_SPACE,
    SQL_SPACE,
    SQL_USABLE,
    SQL_WORD,
    labelled_gateway_rows,
    usable_envoy_rows,
)
from logsift.sources.storage import cut_lineage
from logsift.sources.sinks import write_counts

FIELDS = ["method", "path", "protocol", "status", "trace_id", "service", "tcp_target"]


def gateway_kind_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every usable gateway row labelled ``tcp``, ``internal`` or ``http``."""
    return usable_envoy_rows(spark, base).select("source_file", "file_row", gateway_kind("value").alias("kind"))


def parse_gateway_fields(spark: SparkSession, base: str) -> DataFrame:
    """Method, path, protocol, status, trace id, target service and TCP target of each gateway row."""
    df = labelled_gateway_rows(spark, base)
    return df.select("source_file", "file_row", "kind", *FIELDS)


def normalize_gateway_paths(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct request path with its normalised call path and line count."""
    df = labelled_gateway_rows(spark, base).filter(F.col("path").isNotNull())
    counts = df.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("path", normalize_path("path").alias("norm_path"), "lines")


def gateway_call_patterns(spark: SparkSession, base: str) -> DataFrame:
    """One call-pattern label per gateway row."""
    return labelled_gateway_rows(spark, base).select("source_file", "file_row", "env", "cmdb_id", "pattern")


def pattern_counts_by_env(spark: SparkSession, base: str) -> DataFrame:
    return labelled_gateway_rows(spark, base).groupBy("env", "pattern").agg(F.count(F.lit(1)).alias("lines"))


def gateway_pattern_top20(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent call patterns per environment with their share."""
    counts = with_share(pattern_counts_by_env(spark, base), "lines", ["env"])
    ranked = top_k(counts, k, ["env"], [F.col("lines").desc(), F.col("pattern")])
    return ranked.select("env", F.col("rank").cast("int").alias("rank"), "pattern", "lines", "share")


def gateway_patterns_by_env(spark: SparkSession, base: str) -> DataFrame:
    """Lines and share of every pattern in every environment, 0 where absent.

    The environments, which are few, stand with their totals in one array; every pattern
    takes its cells from there.
    """
    counts = cut_lineage(pattern_counts_by_env(spark, base))
    totals = counts.groupBy("env").agg(F.sum("lines").alias("total"))
    envs = totals.agg(F.collect_list(F.struct("env", "total")).alias("envs")).select("envs").scalar()
    own = counts.groupBy("pattern").agg(F.map_from_entries(F.collect_list(F.struct("env", "lines"))).alias("own"))
    cells = own.select("pattern", "own", F.explode(envs).alias("e"))
    lines = F.coalesce(F.try_element_at("own", F.col("e.env")), F.lit(0)).cast("long")
    return cells.select("pattern", F.col("e.env").alias("env"), lines.alias("lines"), (lines / F.col("e.total")).alias("share"))


def non_200_patterns(spark: SparkSession, base: str) -> DataFrame:
    """HTTP call patterns answered with a status other than 200."""
    df = labelled_gateway_rows(spark, base).filter(
        (F.col("kind") == HTTP) & F.col("status").isNotNull() & (F.col("status") != "200")
    )
    return df.groupBy("env", "method", "norm_path", "status").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("service").alias("services")
    )


def gateway_error_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of HTTP lines with status 400 or above, per environment and target service."""
    df = labelled_gateway_rows(spark, base).filter(F.col("kind") == HTTP)
    errors = F.count_if(F.col("status").try_cast("int") >= 400)
    out = df.groupBy("env", "service").agg(
        F.count(F.lit(1)).alias("http_lines"), F.count("status").alias("with_status"), errors.alias("errors")
    )
    return out.withColumn("error_share", F.try_divide(F.col("errors").cast("double"), F.col("with_status")))


def gateway_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Response times per call: how many calls, median, slow and slowest ones, and the time in total.

    The duration is the eighth field after the request line; lines without it are left out.
    """
    ms = F.nullif(F.regexp_extract("value", DURATION, 1), F.lit("")).cast("long")
    rows = labelled_gateway_rows(spark, base).filter((F.col("kind") == HTTP) & F.col("method").isNotNull()).withColumn("ms", ms)
    by = ["env", "method", "norm_path"]
    found = percentiles(rows.filter(F.col("ms").isNotNull()), by, "ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    return found.select(*by, F.col("values").alias("calls"), "p50_ms", "p95_ms", "p99_ms", F.col("largest").alias("max_ms"), F.col("total").alias("total_ms"))


def tcp_target_counts(spark: SparkSession, base: str) -> DataFrame:
    """Outbound TCP connections per upstream target and port."""
    df = labelled_gateway_rows(spark, base).filter(F.col("kind") == TCP)
    out = df.groupBy("env", "tcp_target").agg(F.count(F.lit(1)).alias("lines"))
    return out.select("env", "tcp_target", F.substring_index("tcp_target", ":", -1).alias("port"), "lines")


def gateway_unparsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """HTTP-kind gateway rows with no request line: their label begins with ``?``."""
    df = labelled_gateway_rows(spark, base).filter((F.col("kind") == HTTP) & F.col("method").isNull())
    return df.select("source_file", "file_row", "cmdb_id", "value")


def quarantine_unparsed_lines(spark: SparkSession, base: str, out: str) -> int:
    """Write the unparsed gateway rows to their own Parquet table; returns the row count."""
    df = gateway_unparsed_lines(spark, base)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).count()


def gateway_pattern_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines per call pattern with their rank (lines descending, then pattern)."""
    counts = labelled_gateway_rows(spark, base).groupBy("pattern").agg(F.count(F.lit(1)).alias("lines"))
    return global_rank(counts, [F.col("lines").desc(), F.col("pattern")]).select("pattern", "lines", "rank")


def write_pattern_counts(report: DataFrame, out: str) -> None:
    """Write ``count<TAB>pattern`` lines, largest first, after a header line."""
    write_counts(report, out, count="lines", text="pattern", header=("count", "pattern"), order="rank")


def write_gateway_pattern_report(spark: SparkSession, base: str, out: str) -> dict:
    """Write ``count<TAB>pattern`` lines, largest first, after a header line.

    Returns the number of distinct patterns and of gateway lines.
    """
    report = gateway_pattern_report(spark, base)
    write_pattern_counts(report, out)
    totals = report.agg(F.count(F.lit(1)).alias("patterns"), F.sum("lines").alias("lines")).first()
    return {"patterns": totals["patterns"], "lines": totals["lines"] or 0}


def approx_distinct_traces(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trace ids per environment and target service (HyperLogLog++)."""
    df = labelled_gateway_rows(spark, base).filter(F.col("trace_id").isNotNull())
    return df.groupBy("env", "service").agg(
        F.approx_count_distinct("trace_id", rsd).alias("approx_traces"), F.count(F.lit(1)).alias("lines")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same definitions in plain SQL over the record table, used by the tests.

_S, _NS, _D, _W = SQL_SPACE, SQL_NON_SPACE, SQL_DIGIT, SQL_WORD
_SQL_REQUEST = f'"([A-Z]+){_S}+(/{_NS}*?){_S}+(HTTP/{_D}(?:\\.{_D})?)"'
_SQL_STATUS = f'HTTP/{_D}(?:\\.{_D})?"{_S}+({_D}{{3}})'
_SQL_TRACE = '"([a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12})"'
_SQL_SERVICE = f'"({_W}[\\pL\\p{{Nl}}\\p{{Mn}}\\p{{Mc}}\\p{{Me}}\\p{{Nd}}\\p{{Pc}}.-]*):{_D}{{2,5}}"'
_SQL_TCP = f'"({_D}{{1,3}}\\.{_D}{{1,3}}\\.{_D}{{1,3}}\\.{_D}{{1,3}}):({_D}{{2,5}})"{_S}+outbound\\|({_D}+)'

_SQL_SEGMENTS = "list_filter(string_split(split_part(path, '?', 1), '/'), lambda s: s <> '')"
_SQL_NORM = (
    f"CASE WHEN path IS NULL THEN NULL WHEN len({_SQL_SEGMENTS}) > 0 THEN array_to_string(list_transform({_SQL_SEGMENTS}, "
    "lambda s: CASE WHEN regexp_matches(s, '^[A-Z0-9_\\-]+$') THEN '<*>' "
    "WHEN contains(s, '.') THEN regexp_extract(s, '[^.]*$', 0) ELSE s END), '/') "
    "ELSE split_part(path, '?', 1) END"
)

GATEWAY_ROWS_SQL = f"""
WITH g AS (
  SELECT *,
    CASE WHEN regexp_matches(value, '^"-{_S}+-{_S}+-"') THEN 'tcp'
         WHEN regexp_matches(value, '^(?i:warning|error|info|debug|trace){_S}') THEN 'internal'
         ELSE 'http' END AS kind
  FROM log_records
  WHERE suffix(log_name, 'envoy_gateway') AND {SQL_USABLE}
), f AS (
  SELECT *,
    CASE WHEN kind = 'http' THEN nullif(regexp_extract(value, '{_SQL_REQUEST}', 1), '') END AS method,
    CASE WHEN kind = 'http' THEN nullif(regexp_extract(value, '{_SQL_REQUEST}', 2), '') END AS path,
    CASE WHEN kind = 'http' THEN nullif(regexp_extract(value, '{_SQL_REQUEST}', 3), '') END AS protocol,
    CASE WHEN kind = 'http' THEN nullif(regexp_extract(value, '{_SQL_STATUS}', 1), '') END AS status,
    CASE WHEN kind = 'http' THEN nullif(regexp_extract(value, '{_SQL_TRACE}', 1), '') END AS trace_id,
    CASE WHEN kind = 'http' THEN nullif(regexp_extract(value, '{_SQL_SERVICE}', 1), '') END AS service,
    CASE WHEN kind = 'tcp' AND regexp_matches(value, '{_SQL_TCP}')
         THEN regexp_extract(value, '{_SQL_TCP}', 1) || ':' || regexp_extract(value, '{_SQL_TCP}', 3) END AS tcp_target
  FROM g
), n AS (
  SELECT *, {_SQL_NORM} AS norm_path FROM f
), gw AS (
  SELECT *,
    CASE WHEN kind = 'tcp' THEN CASE WHEN tcp_target IS NOT NULL THEN 'TCP → port:' || regexp_extract(tcp_target, '[^:]*$', 0) ELSE 'TCP' END
         WHEN kind = 'internal' THEN 'envoy internal'
         ELSE coalesce(method, '?') || ' ' || coalesce(norm_path, '') || CASE WHEN status IS NOT NULL THEN ' → ' || status ELSE '' END
    END AS pattern
  FROM n
)
"""

GATEWAY_KIND_SQL = GATEWAY_ROWS_SQL + "SELECT source_file, file_row, kind FROM gw"

PARSE_GATEWAY_FIELDS_SQL = GATEWAY_ROWS_SQL + (
    "SELECT source_file, file_row, kind, method, path, protocol, status, trace_id, service, tcp_target FROM gw"
)

NORMALIZE_GATEWAY_PATHS_SQL = GATEWAY_ROWS_SQL + (
    "SELECT path, any_value(norm_path) AS norm_path, count(*) AS lines FROM gw WHERE path IS NOT NULL GROUP BY path"
)

GATEWAY_CALL_PATTERNS_SQL = GATEWAY_ROWS_SQL + "SELECT source_file, file_row, env, cmdb_id, pattern FROM gw"

GATEWAY_PATTERN_TOP20_SQL = GATEWAY_ROWS_SQL + """
, c AS (SELECT env, pattern, count(*) AS lines FROM gw GROUP BY env, pattern)
, r AS (
  SELECT env, pattern, lines, row_number() OVER (PARTITION BY env ORDER BY lines DESC, pattern) AS rank,
         lines / sum(lines) OVER (PARTITION BY env) AS share
  FROM c
)
SELECT env, CAST(rank AS INTEGER) AS rank, pattern, lines, share FROM r WHERE rank <= 20
"""

NON_200_PATTERNS_SQL = GATEWAY_ROWS_SQL + """
SELECT env, method, norm_path, status, count(*) AS lines, count(DISTINCT service) AS services
FROM gw WHERE kind = 'http' AND status IS NOT NULL AND status <> '200'
GROUP BY env, method, norm_path, status
"""

GATEWAY_ERROR_SHARE_SQL = GATEWAY_ROWS_SQL + """
SELECT env, service, count(*) AS http_lines, count(status) AS with_status,
       count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400) AS errors,
       CASE WHEN count(status) > 0 THEN (count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400)) / count(status) END AS error_share
FROM gw WHERE kind = 'http' GROUP BY env, service
"""

TCP_TARGET_COUNTS_SQL = GATEWAY_ROWS_SQL + """
SELECT env, tcp_target, regexp_extract(tcp_target, '[^:]*$', 0) AS port, count(*) AS lines
FROM gw WHERE kind = 'tcp' GROUP BY env, tcp_target
"""

GATEWAY_PATTERNS_BY_ENV_SQL = GATEWAY_ROWS_SQL + """
, c AS (SELECT env, pattern, count(*) AS lines FROM gw GROUP BY env, pattern)
, e AS (SELECT env, sum(lines) AS env_lines FROM c GROUP BY env)
, p AS (SELECT DISTINCT pattern FROM c)
SELECT p.pattern, e.env, coalesce(c.lines, 0) AS lines, coalesce(c.lines, 0) / e.env_lines AS share
FROM p CROSS JOIN e LEFT JOIN c ON c.pattern = p.pattern AND c.env = e.env
"""

GATEWAY_UNPARSED_LINES_SQL = GATEWAY_ROWS_SQL + (
    "SELECT source_file, file_row, cmdb_id, value FROM gw WHERE kind = 'http' AND method IS NULL"
)

GATEWAY_PATTERN_REPORT_SQL = GATEWAY_ROWS_SQL + """
SELECT pattern, count(*) AS lines, CAST(row_number() OVER (ORDER BY count(*) DESC, pattern) AS INTEGER) AS rank
FROM gw GROUP BY pattern
"""
