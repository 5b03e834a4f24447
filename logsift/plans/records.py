"""Record-level jobs: ingest, typing, volumes, quality, duplicates, lateness.

These read the raw record table once and are narrow transformations plus
one aggregate or window.  Totals used as denominators are scalar subqueries
(one value broadcast to every task), never joins against all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.text import (
    EDGE_SPACE_PATTERN,
    NON_BLANK_PATTERN,
    classify,
    epoch_seconds,
    epoch_to_ts,
    floor_ts,
    is_usable,
    log_type_by_suffix,
    strip_value,
)
from logsift.operators.ranking import global_rank, rank_within
from logsift.operators.records import RECORD_COLUMNS, typed_records, usable_records
from logsift.plans.common import SQL_EPOCH, SQL_LOG_TYPE, SQL_NON_BLANK, SQL_TS, SQL_USABLE, records
from logsift.sources.sinks import write_table
from logsift.sources.tables import LOG_RECORDS_SCHEMA, load_table, table_path

TYPED_COLUMNS = [*RECORD_COLUMNS, "log_type", "ts"]


def _type_or_other(name: str = "log_name"):
    return F.coalesce(log_type_by_suffix(name), F.lit("other"))


# ---------------------------------------------------------------- ingest


def classified_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw records read with a fixed schema, with ``log_type``, ``ts`` and a quarantine ``reason``."""
    df = spark.read.schema(LOG_RECORDS_SCHEMA).parquet(table_path(base, "log_records"))
    df = df.withColumn("log_type", classify("log_name", "suffix")).withColumn("ts", epoch_to_ts("timestamp"))
    reason = F.when(~is_usable("value"), F.lit("no_value")).when(F.col("log_type").isNull(), F.lit("unknown_type"))
    return df.withColumn("reason", reason)


def ingest_log_records(spark: SparkSession, base: str) -> DataFrame:
    """Usable typed records with ``log_type`` and ``ts``; values are not altered."""
    df = classified_records(spark, base)
    return df.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def ingest_log_records_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the typed table (partitioned by env and log_type) and the quarantine.

    ``out/typed`` holds usable typed rows, ``out/quarantine`` the others with
    their reason.  Returns rows read, kept and quarantined per log type.
    """
    df = classified_records(spark, base)
    write_table(df.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS), f"{out}/typed", ["env", "log_type"])
    write_table(df.filter(F.col("reason").isNotNull()), f"{out}/quarantine", ["reason"])
    kept = spark.read.parquet(f"{out}/typed").groupBy("log_type").agg(F.count(F.lit(1)).alias("kept"))
    quarantined = spark.read.parquet(f"{out}/quarantine").groupBy(
        F.coalesce("log_type", F.lit("unknown")).alias("log_type")
    ).agg(F.count(F.lit(1)).alias("quarantined"))
    report = kept.join(quarantined, "log_type", "full").na.fill(0, ["kept", "quarantined"])
    return report.withColumn("read", F.col("kept") + F.col("quarantined"))


def drop_unusable_values(spark: SparkSession, base: str) -> DataFrame:
    """Usable typed rows with their value stripped of surrounding white space."""
    df = usable_records(records(spark, base))
    return df.select("source_file", "file_row", "log_type", strip_value("value").alias("value"))


def classify_log_types(spark: SparkSession, base: str) -> DataFrame:
    """Every row's log type under the suffix, substring and default rules."""
    df = records(spark, base)
    return df.select(
        "source_file",
        "file_row",
        "log_name",
        classify("log_name", "suffix").alias("by_suffix"),
        classify("log_name", "substring").alias("by_substring"),
        classify("log_name", "default").alias("with_default"),
    )


# ---------------------------------------------------------------- volumes


def log_volume_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Usable and all typed rows per log type and source file, per log type, and overall."""
    df = typed_records(records(spark, base))
    return df.rollup("log_type", "source_file").agg(
        F.count_if(is_usable("value")).alias("lines"), F.count(F.lit(1)).alias("all_rows")
    )


def hourly_log_volume(spark: SparkSession, base: str) -> DataFrame:
    """Rows and usable rows per environment, log type (or ``other``) and hour."""
    df = records(spark, base)
    hour = floor_ts(epoch_seconds("timestamp"), 3600)
    return df.groupBy("env", _type_or_other().alias("log_type"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_usable("value")).alias("usable")
    )


def instance_volume_skew(spark: SparkSession, base: str) -> DataFrame:
    """Rows per emitting instance, their share of all rows, rank and environments."""
    df = records(spark, base)
    total = df.agg(F.count(F.lit(1))).scalar()
    per = df.groupBy("cmdb_id").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("env").alias("envs"))
    per = per.withColumn("share", F.col("rows") / total)
    ranked = global_rank(per, [F.col("rows").desc(), F.col("cmdb_id")])
    return ranked.select("cmdb_id", "rows", "share", "rank", "envs")


def value_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of null, empty, blank, padded and multi-line values and bad timestamps."""
    df = records(spark, base)
    v = F.col("value")
    blank = v.isNotNull() & (F.length(v) > 0) & ~v.rlike(NON_BLANK_PATTERN)
    padded = is_usable(v) & v.rlike(EDGE_SPACE_PATTERN)
    bad_ts = F.col("timestamp").isNull() | ~F.col("timestamp").rlike(r"^[0-9]+\z")
    return df.groupBy("env", _type_or_other().alias("log_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(F.length(v) == 0).alias("empty_value"),
        F.count_if(blank).alias("blank_value"),
        F.count_if(padded).alias("padded"),
        F.count_if(bad_ts).alias("bad_timestamp"),
        F.count_if(v.contains("\n")).alias("multiline"),
    )


# ---------------------------------------------------------------- duplicates and order


def duplicate_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Record ids seen more than once: copies, positions, files and distinct contents."""
    df = records(spark, base)
    content = F.struct("timestamp", "cmdb_id", "log_name", "value", "env")
    out = df.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct("source_file", "file_row")).alias("positions"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct(content).alias("contents"),
    )
    return out.filter(F.col("copies") > 1)


def dedupe_log_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record id: the one at the earliest file position."""
    df = records(spark, base)
    keep = F.min(F.struct("source_file", "file_row", *[c for c in RECORD_COLUMNS if c not in ("source_file", "file_row")]))
    out = df.groupBy("log_id").agg(keep.alias("_r"))
    return out.select(*[F.col("_r")[c].alias(c) for c in RECORD_COLUMNS])


def dedupe_log_records_job(spark: SparkSession, base: str, out: str) -> int:
    """Write the deduplicated table; returns its row count."""
    write_table(dedupe_log_records(spark, base), out)
    return spark.read.parquet(out).count()


def late_arrivals(spark: SparkSession, base: str, min_lag: int = 60, chunk_rows: int = 100_000) -> DataFrame:
    """Records whose event time is more than ``min_lag`` seconds before a time seen earlier in their file.

    The running maximum is computed in two levels so that one very large
    file is still spread over many tasks: per chunk of ``chunk_rows`` file
    positions, and across chunks from per-chunk maxima.
    """
    df = records(spark, base).withColumn("_s", epoch_seconds("timestamp")).filter(F.col("_s").isNotNull())
    df = df.withColumn("_chunk", F.floor(F.col("file_row") / chunk_rows))
    in_chunk = Window.partitionBy("source_file", "_chunk").orderBy("file_row").rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_prior_in", F.max("_s").over(in_chunk))
    chunks = df.groupBy("source_file", "_chunk").agg(F.max("_s").alias("_cmax"))
    before = Window.partitionBy("source_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_file", "_chunk", F.max("_cmax").over(before).alias("_prior_chunks"))
    df = df.join(chunks, ["source_file", "_chunk"], "left")
    prior = F.greatest("_prior_in", "_prior_chunks")
    lag = prior - F.col("_s")
    flagged = df.withColumn("lag_seconds", lag).filter(F.col("lag_seconds") > min_lag)
    flagged = flagged.dropDuplicates(["source_file", "_chunk", "file_row"])
    return flagged.select("source_file", "file_row", "env", F.timestamp_seconds("_s").alias("ts"), "lag_seconds")


def first_rows_per_type(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The first ``n`` usable records of each log type in file order (``n=0``: all).

    ``dense_rank`` gives copies of a record the same position, and Spark
    keeps only the first ``n`` positions per type inside each task before
    the shuffle.
    """
    df = usable_records(records(spark, base)).select("log_type", "source_file", "file_row", "value")
    if n == 0:
        # Every record: collapse copies, then number each type's records across many tasks.
        whole = df.distinct()
        ranked = rank_within(whole, ["log_type"], [F.col("source_file"), F.col("file_row")], "pos")
        return ranked.select("log_type", "pos", "source_file", "file_row", "value")
    w = Window.partitionBy("log_type").orderBy("source_file", "file_row")
    ranked = df.withColumn("pos", F.dense_rank().over(w).cast("int")).filter(F.col("pos") <= n)
    return ranked.dropDuplicates(["log_type", "pos"]).select("log_type", "pos", "source_file", "file_row", "value")


def discover_log_files(spark: SparkSession, base: str) -> DataFrame:
    """Log CSV files of a directory listing: any depth, ``.csv`` in any case, no hidden or ``_`` names."""
    df = spark.read.parquet(table_path(base, "source_files"))
    name = F.substring_index("path", "/", -1)
    keep = F.lower(name).endswith(".csv") & ~name.startswith(".") & ~name.startswith("_")
    env = F.nullif(F.regexp_extract("path", r"(site[0-9]+)", 1), F.lit(""))
    return df.filter(keep).select("path", env.alias("env"), "size_bytes")


def reconcile_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Every listed or read file with its rows, its records and how many of its records are missing.

    A file's records are numbered from 1, so what is missing below its largest number
    follows from counts alone.  Rows are counted per record first, which spreads a large
    file over many tasks.  ``status`` is ``loaded``, ``incomplete`` or ``not_loaded`` for
    files that a load should read, else ``unexpected`` or, without rows, ``ignored``.
    """
    copies = load_table(spark, base, "log_records").groupBy(F.col("source_file").alias("path"), "file_row").agg(F.count("*").alias("copies"))
    read = copies.groupBy("path").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("records"),
        (F.greatest(F.max("file_row"), F.lit(0)) - F.count_if(F.col("file_row") > 0)).alias("missing_rows"),
    )
    listed = load_table(spark, base, "source_files").select("path")
    wanted = discover_log_files(spark, base).select("path", F.lit(True).alias("expected"))
    out = listed.join(wanted, "path", "left").join(read, "path", "full").na.fill(False, ["expected"]).na.fill(0, ["rows", "records", "missing_rows"])
    read_any, expected = F.col("rows") > 0, F.col("expected")
    status = (
        F.when(expected & ~read_any, "not_loaded")
        .when(expected & (F.col("missing_rows") > 0), "incomplete")
        .when(expected, "loaded")
        .when(read_any, "unexpected")
        .otherwise("ignored")
    )
    return out.select("path", "expected", "rows", "records", "missing_rows", status.alias("status"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_SPACE_ALL = r"[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\pZ]"
_SQL_TYPED = f"SELECT *, {SQL_LOG_TYPE} AS log_type FROM log_records"
_SQL_OTHER_TYPE = f"coalesce({SQL_LOG_TYPE}, 'other')"

INGEST_LOG_RECORDS_SQL = f"""
SELECT log_id, timestamp, cmdb_id, log_name, value, env, source_file, file_row, log_type, {SQL_TS} AS ts
FROM ({_SQL_TYPED}) WHERE log_type IS NOT NULL AND {SQL_USABLE}
"""

DROP_UNUSABLE_VALUES_SQL = f"""
SELECT source_file, file_row, log_type,
       regexp_replace(value, '^{_SQL_SPACE_ALL}+|{_SQL_SPACE_ALL}+$', '', 'g') AS value
FROM ({_SQL_TYPED}) WHERE log_type IS NOT NULL AND {SQL_USABLE}
"""

CLASSIFY_LOG_TYPES_SQL = """
SELECT source_file, file_row, log_name,
  CASE WHEN suffix(log_name, 'envoy_gateway') THEN 'envoy' WHEN suffix(log_name, 'service_application') THEN 'service' END AS by_suffix,
  CASE WHEN contains(log_name, 'envoy_gateway') THEN 'envoy' WHEN contains(log_name, 'service_application') THEN 'service' END AS by_substring,
  CASE WHEN log_name IS NOT NULL AND suffix(log_name, 'envoy_gateway') THEN 'envoy' ELSE 'service' END AS with_default
FROM log_records
"""

LOG_VOLUME_ROLLUP_SQL = f"""
SELECT log_type, source_file, count(*) FILTER (WHERE {SQL_USABLE}) AS lines, count(*) AS all_rows
FROM ({_SQL_TYPED}) WHERE log_type IS NOT NULL
GROUP BY ROLLUP (log_type, source_file)
"""

HOURLY_LOG_VOLUME_SQL = f"""
SELECT env, {_SQL_OTHER_TYPE} AS log_type,
       make_timestamp((({SQL_EPOCH}) - (({SQL_EPOCH}) % 3600)) * 1000000) AS hour,
       count(*) AS rows, count(*) FILTER (WHERE {SQL_USABLE}) AS usable
FROM log_records GROUP BY ALL
"""

INSTANCE_VOLUME_SKEW_SQL = """
SELECT cmdb_id, count(*) AS rows, count(*) / (SELECT count(*) FROM log_records) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cmdb_id) AS INTEGER) AS rank,
       count(DISTINCT env) AS envs
FROM log_records GROUP BY cmdb_id
"""

VALUE_QUALITY_REPORT_SQL = f"""
SELECT env, {_SQL_OTHER_TYPE} AS log_type, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS null_value,
  count(*) FILTER (WHERE length(value) = 0) AS empty_value,
  count(*) FILTER (WHERE length(value) > 0 AND NOT regexp_matches(value, '{SQL_NON_BLANK}')) AS blank_value,
  count(*) FILTER (WHERE {SQL_USABLE} AND regexp_matches(value, '^{_SQL_SPACE_ALL}|{_SQL_SPACE_ALL}$')) AS padded,
  count(*) FILTER (WHERE timestamp IS NULL OR NOT regexp_matches(timestamp, '^[0-9]+$')) AS bad_timestamp,
  count(*) FILTER (WHERE contains(value, chr(10))) AS multiline
FROM log_records GROUP BY ALL
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT log_id, count(*) AS copies,
       count(DISTINCT {'f': source_file, 'r': file_row}) AS positions,
       count(DISTINCT source_file) AS files,
       count(DISTINCT {'t': timestamp, 'c': cmdb_id, 'n': log_name, 'v': value, 'e': env}) AS contents
FROM log_records GROUP BY log_id HAVING count(*) > 1
"""

DEDUPE_LOG_RECORDS_SQL = """
SELECT log_id, timestamp, cmdb_id, log_name, value, env, source_file, file_row FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY source_file, file_row) AS r FROM log_records
) WHERE r = 1
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT DISTINCT source_file, file_row, env, {SQL_EPOCH} AS s FROM log_records
), p AS (
  SELECT *, max(s) OVER (PARTITION BY source_file ORDER BY file_row
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r WHERE s IS NOT NULL
)
SELECT source_file, file_row, env, make_timestamp(s * 1000000) AS ts, prior_max - s AS lag_seconds
FROM p WHERE prior_max - s > 60
"""

FIRST_ROWS_PER_TYPE_SQL = f"""
WITH r AS (
  SELECT DISTINCT log_type, source_file, file_row, value FROM ({_SQL_TYPED})
  WHERE log_type IS NOT NULL AND {SQL_USABLE}
)
SELECT log_type, CAST(pos AS INTEGER) AS pos, source_file, file_row, value FROM (
  SELECT *, row_number() OVER (PARTITION BY log_type ORDER BY source_file, file_row) AS pos FROM r
) WHERE pos <= 1000
"""

DISCOVER_LOG_FILES_SQL = """
SELECT path, nullif(regexp_extract(path, '(site[0-9]+)', 1), '') AS env, size_bytes FROM source_files
WHERE suffix(lower(regexp_extract(path, '[^/]*$', 0)), '.csv')
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
"""

RECONCILE_SOURCE_FILES_SQL = f"""
WITH wanted AS ({DISCOVER_LOG_FILES_SQL}),
numbered AS (
  SELECT source_file AS path, count(*) AS n, count(DISTINCT file_row) AS records, max(file_row) AS last FROM log_records GROUP BY ALL
),
present AS (SELECT source_file AS path, count(DISTINCT file_row) AS n FROM log_records WHERE file_row >= 1 GROUP BY ALL),
files AS (SELECT path FROM source_files UNION SELECT source_file FROM log_records)
SELECT path, wanted.path IS NOT NULL AS expected, coalesce(numbered.n, 0) AS rows, coalesce(records, 0) AS records,
       greatest(coalesce(last, 0), 0) - coalesce(present.n, 0) AS missing_rows,
       CASE WHEN expected THEN CASE WHEN rows = 0 THEN 'not_loaded' WHEN missing_rows > 0 THEN 'incomplete' ELSE 'loaded' END
            WHEN rows > 0 THEN 'unexpected' ELSE 'ignored' END AS status
FROM files LEFT JOIN wanted USING (path) LEFT JOIN numbered USING (path) LEFT JOIN present USING (path)
"""
