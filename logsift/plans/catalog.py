"""Catalogue jobs: scoring, matching, labelling and the analyses built on labels.

Lines are matched against the catalogue through a broadcast candidate
table (:mod:`logsift.operators.matching`), so labelling a record is a
map-side step: the big record table is never shuffled to meet the
catalogue.  Analyses aggregate the labelled rows by their own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.text import ENVOY, SERVICE, epoch_seconds
from logsift.operators.matching import catalog_templates, match_lines, score_pairs
from logsift.operators.mining import DEFAULT_SHARDS, generalize, merge_templates, mine_templates_with_members, partial_templates
from logsift.operators.ranking import rank_within, with_share
from logsift.operators.records import distinct_lines, usable_records, with_masked_lines
from logsift.plans.common import cut_lineage, records, written_table
from logsift.plans.lines import distinct_masked_lines
from logsift.plans.runs import catalog_upsert
from logsift.sources.sinks import write_table
from logsift.sources.tables import load_table

LABEL_COLUMNS = ["source_file", "file_row", "log_id", "env", "cmdb_id", "log_type", "ts", "template_id"]


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "template_catalog")


def similarity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct masked line scored against every same-type, same-length template."""
    lines = distinct_masked_lines(spark, base).select("log_type", "line", "n_tokens")
    return score_pairs(lines, catalog(spark, base))


def match_catalog_templates(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct masked line's best catalogue template, or NULL."""
    lines = distinct_masked_lines(spark, base).select("log_type", "line", "n_tokens", "weight")
    out = match_lines(lines, catalog(spark, base))
    return out.select("log_type", "line", "n_tokens", "weight", "template_id", "similarity")


def unmatched_masked_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines no template covers, ranked heaviest first within their log type."""
    m = match_catalog_templates(spark, base).filter(F.col("template_id").isNull())
    ranked = rank_within(m, ["log_type"], [F.col("weight").desc(), F.col("line")])
    return ranked.select("log_type", "line", "n_tokens", "weight", "rank")


def template_counts(rows: DataFrame, templates: DataFrame, by: Sequence[str]) -> DataFrame:
    """``lines`` per ``by``, log type and matched template (null: none), from masked records.

    Equal lines are added up before they are matched, so the catalogue is searched once
    for each of them and not once for each record.
    """
    counts = rows.groupBy(*by, "log_type", "line").agg(F.max("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("lines"))
    return match_lines(counts, templates).groupBy(*by, "log_type", "template_id").agg(F.sum("lines").alias("lines"))


def timed_lines(spark: SparkSession, base: str, width: int) -> DataFrame:
    """Masked records that have an event time, with ``start``, the epoch second of their bucket."""
    rows = with_masked_lines(usable_records(records(spark, base))).withColumn("_s", epoch_seconds("timestamp"))
    return rows.filter(F.col("_s").isNotNull()).withColumn("start", F.col("_s") - F.pmod("_s", F.lit(width)))


def label_log_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record (copies collapsed) with its catalogue template id.

    Matching is a map-side step per row; copies of a record (equal in every
    column) give equal output rows, so they are collapsed afterwards with a
    hash-aggregated distinct over the narrow output columns, and the long
    values are never shuffled.
    """
    df = with_masked_lines(usable_records(records(spark, base)))
    df = df.withColumn("ts", F.timestamp_seconds(epoch_seconds("timestamp")))
    return match_lines(df, catalog(spark, base), tokens=F.col("tokens")).select(*LABEL_COLUMNS).distinct()


def label_log_records_job(spark: SparkSession, base: str, out: str) -> None:
    """Write the labelled table partitioned by env and log_type."""
    write_table(label_log_records(spark, base), out, ["env", "log_type"])


def template_trend(spark: SparkSession, base: str, width: int = 3600) -> DataFrame:
    """Lines per environment, log type, template and hour (``width`` seconds)."""
    counts = template_counts(timed_lines(spark, base, width), catalog(spark, base), ["env", "start"])
    return counts.select("env", "log_type", "template_id", F.timestamp_seconds("start").alias("bucket"), "lines")


def frequency_shifts(spark: SparkSession, base: str, width: int = 600, lookback: int = 12, z: float = 3.0) -> DataFrame:
    """Buckets whose count departs from the mean of the ``lookback`` buckets before it.

    Series span the buckets from the earliest to the latest of all counted rows, with
    zeros where nothing fell.  A bucket can only depart if it or one before it in the
    look-back has rows, so each count is sent to just the buckets that look back on it.
    """
    found = template_counts(timed_lines(spark, base, width), catalog(spark, base), ["env", "start"])
    # Saved once: the counts feed both the span and the sums.
    return shifted_counts(cut_lineage(found.filter(F.col("template_id").isNotNull()).drop("log_type")), width, lookback, z)


def shifted_counts(counts: DataFrame, width: int, lookback: int, z: float) -> DataFrame:
    """The rows of ``counts`` (env, template_id, start, lines), zeros included, that depart from those before them."""
    counts = counts.withColumnRenamed("start", "_b")
    span = counts.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    sent = counts.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
    sent = sent.withColumn("_b", F.col("_b") + F.col("_k") * width)
    before = F.when(F.col("_k") > 0, F.col("lines")).otherwise(0)
    sums = sent.groupBy("env", "template_id", "_b").agg(
        F.sum(F.when(F.col("_k") == 0, F.col("lines")).otherwise(0)).alias("lines"),
        F.sum(before.cast("decimal(19,0)")).alias("_sum"),
        F.sum((before.cast("decimal(19,0)") * before.cast("decimal(19,0)")).cast("decimal(38,0)")).alias("_squares"),
    )
    # Squares of large counts are beyond 64 bits.
    total = F.col("_sum").cast("decimal(19,0)")
    spread = (F.lit(lookback) * F.col("_squares") - total * total).cast("double")
    stats = sums.filter((F.col("_b") <= hi) & (F.col("_b") >= lo + lookback * width)).select(
        "env",
        "template_id",
        F.timestamp_seconds("_b").alias("bucket"),
        "lines",
        (F.col("_sum").cast("double") / lookback).alias("mean"),
        F.sqrt(spread / (lookback * (lookback - 1))).alias("stddev"),
    )
    dev = F.abs(F.col("lines") - F.col("mean"))
    return stats.filter(((F.col("stddev") > 0) & (dev > z * F.col("stddev"))) | ((F.col("stddev") == 0) & (dev > 0)))


def compare_environments(spark: SparkSession, base: str) -> DataFrame:
    """Lines and share of each template (NULL: unmatched) per environment and log type."""
    counts = template_counts(with_masked_lines(usable_records(records(spark, base))), catalog(spark, base), ["env"])
    return with_share(counts.select("env", "log_type", "template_id", "lines"), "lines", ["env", "log_type"])


def rare_templates(spark: SparkSession, base: str, max_share: float = 0.001) -> DataFrame:
    """Matched templates holding less than ``max_share`` of their log type's lines."""
    rows = with_masked_lines(usable_records(records(spark, base)))
    matched = match_lines(distinct_lines(rows, order=()), catalog(spark, base))
    counts = matched.groupBy("log_type", "template_id").agg(F.sum("weight").alias("lines"))
    shares = with_share(counts, "lines", ["log_type"])
    rare = shares.filter(F.col("template_id").isNotNull() & (F.col("share") < max_share))
    texts = catalog(spark, base).select("template_id", "template")
    return rare.join(texts, "template_id").select("log_type", "template_id", "template", "lines", "share")


def template_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last appearance of each template per environment, and the first instance."""
    df = label_log_records(spark, base).filter(F.col("template_id").isNotNull() & F.col("ts").isNotNull())
    out = df.groupBy("env", "template_id").agg(
        F.min(F.struct("ts", "cmdb_id")).alias("_first"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("lines")
    )
    return out.select(
        "env", "template_id", F.col("_first")["ts"].alias("first_ts"), "last_ts",
        F.col("_first")["cmdb_id"].alias("first_cmdb"), "lines"
    )


def validate_template_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue entries that are duplicated, all wildcards, empty or with a bad threshold."""
    t = catalog_templates(catalog(spark, base))
    same = Window.partitionBy("log_type", "tokens")
    t = t.withColumn("_copies", F.count(F.lit(1)).over(same))
    issues = F.array_compact(
        F.array(
            F.when(F.col("_copies") > 1, F.lit("duplicate_text")),
            F.when((F.col("n_tokens") > 0) & (F.col("wildcards") == F.col("n_tokens")), F.lit("all_wildcards")),
            F.when(F.col("n_tokens") == 0, F.lit("empty")),
            F.when(F.col("st").isNotNull() & ~((F.col("st") >= 0) & (F.col("st") <= 1)), F.lit("bad_st")),
        )
    )
    return t.select("template_id", "log_type", F.explode(issues).alias("issue"), "template")


def generalize_catalog_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each matched template refined to the tightest template over its matched lines."""
    m = match_catalog_templates(spark, base).filter(F.col("template_id").isNotNull())
    m = m.withColumn("tokens", F.split("line", " "))
    g = generalize(m, ["template_id"], tokens="tokens", weight="weight").withColumnRenamed("template", "refined")
    texts = catalog(spark, base).select("template_id", "log_type", "template")
    return g.join(texts, "template_id").select("template_id", "log_type", "template", "refined", "lines", "distinct_lines")


def extend_catalog(lines: DataFrame, templates: DataFrame, shards: int = DEFAULT_SHARDS) -> tuple[DataFrame, DataFrame]:
    """The catalogue with templates for the ``lines`` it does not cover, and the lines with their match.

    ``lines`` are distinct weighted lines.  Only unmatched ones are mined.  Catalogue rows
    stay as they are; new ones get ids above the largest, no threshold of their own, and
    only token lists that their log type lacks.  All new lines fit a template afterwards,
    but a template of wildcards only does not match them.
    """
    matched = cut_lineage(match_lines(lines, templates))
    unknown = matched.where(F.col("template_id").isNull()).drop("template_id", "similarity")
    mined = cut_lineage(merge_templates(partial_templates(unknown, shards=shards), shards=shards))
    added = catalog_upsert(templates, mined).where("is_new").drop("is_new")
    return templates.unionByName(added.withColumn("created_at", F.current_timestamp()), allowMissingColumns=True), matched


def mining_accuracy_report(spark: SparkSession, base: str) -> DataFrame:
    """Where mined templates and catalogue templates share lines, which shows splits and mix-ups.

    The accuracy over all pairs of records is written beside it, see :func:`pair_accuracy`.
    """
    lines = cut_lineage(match_lines(distinct_masked_lines(spark, base), catalog(spark, base)))
    templates, members = mine_templates_with_members(lines.select("log_type", "line", "n_tokens", "weight"))
    texts = templates.select("log_type", "n_tokens", F.col("template_id").alias("mined"), F.col("template").alias("mined_template"))
    mined = members.withColumnRenamed("template_id", "mined").join(texts, ["log_type", "n_tokens", "mined"])
    both = lines.join(mined.select("log_type", "line", "mined_template"), ["log_type", "line"])
    shared = cut_lineage(both.groupBy("log_type", "mined_template", "template_id").agg(F.sum("weight").alias("lines")))
    written_table(pair_accuracy(shared), "mining-accuracy")
    shared = with_share(shared, "lines", ["log_type", "mined_template"], "mined_share")
    shared = with_share(shared, "lines", ["log_type", "template_id"], "catalog_share")
    return shared.select("log_type", "mined_template", "template_id", "lines", "mined_share", "catalog_share")


def pair_accuracy(shared: DataFrame) -> DataFrame:
    """Precision, recall and F-measure per log type over pairs of records that have a catalogue template."""
    known = shared.filter(F.col("template_id").isNotNull())

    def pairs(*by: str) -> DataFrame:
        sizes = known.groupBy("log_type", *by).agg(F.sum("lines").cast("double").alias("n"))
        return sizes.groupBy("log_type").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("_".join(["in", *by])))

    out = pairs("mined_template", "template_id").join(pairs("mined_template"), "log_type").join(pairs("template_id"), "log_type")
    same = F.col("in_mined_template_template_id")
    return out.select(
        "log_type", F.try_divide(same, F.col("in_mined_template")).alias("precision"), F.try_divide(same, F.col("in_template_id")).alias("recall"),
        F.try_divide(2 * same, F.col("in_mined_template") + F.col("in_template_id")).alias("f_measure"),
    )


def extend_catalog_from_logs(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalogue extended by the templates of new lines; report lines and templates per log type."""
    old = catalog(spark, base)
    extended, lines = extend_catalog(distinct_masked_lines(spark, base), old)
    extended = written_table(extended, "catalog")
    added = extended.join(old, "template_id", "left_anti").groupBy("log_type").agg(F.count("*").alias("new_templates"))
    known = F.sum(F.when(F.col("template_id").isNotNull(), F.col("weight")).otherwise(0))
    counts = lines.groupBy("log_type").agg(F.sum("weight").alias("lines"), known.alias("known_lines"))
    types = spark.range(1).select(F.explode(F.array(F.lit(ENVOY), F.lit(SERVICE))).alias("log_type"))
    out = types.join(counts, "log_type", "left").join(added, "log_type", "left").na.fill(0)
    return out.select("log_type", "lines", "known_lines", (F.col("lines") - F.col("known_lines")).alias("new_lines"), "new_templates")


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_TEMPLATE_CATALOG_SQL = """
WITH t AS (
  SELECT template_id, log_type, template, st,
         list_filter(regexp_split_to_array(template, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks
  FROM template_catalog
), d AS (
  SELECT *, count(*) OVER (PARTITION BY log_type, toks) AS copies FROM t
)
SELECT template_id, log_type, 'duplicate_text' AS issue, template FROM d WHERE copies > 1
UNION ALL
SELECT template_id, log_type, 'all_wildcards', template FROM d
  WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: x = '<*>')) = len(toks)
UNION ALL
SELECT template_id, log_type, 'empty', template FROM d WHERE len(toks) = 0
UNION ALL
SELECT template_id, log_type, 'bad_st', template FROM d WHERE st IS NOT NULL AND (isnan(st) OR st < 0 OR st > 1)
"""


def error_window_templates(
    spark: SparkSession, base: str, width: int = 300, min_error_share: float = 0.2, min_with_status: int = 20
) -> DataFrame:
    """Service templates over-represented in windows where the gateway's error share is high.

    A window (``width`` seconds, per environment) is hot when at least
    ``min_with_status`` HTTP gateway lines carry a status and at least
    ``min_error_share`` of them are 400 or above.  For each (env, template)
    seen on service lines: lines in hot and in other windows, the template's
    share of all service lines in hot windows and in other windows, and
    ``lift`` = hot share / other share (NULL when the template never occurs
    outside hot windows).  Only templates with a line in a hot window are
    reported.  Everything is aggregated before it is joined: windows and
    templates are small keys, rows never meet rows.
    """
    from logsift.functions.gateway import HTTP
    from logsift.plans.common import labelled_gateway_rows

    g = labelled_gateway_rows(spark, base).withColumn("_s", epoch_seconds("timestamp"))
    g = g.filter((F.col("kind") == HTTP) & F.col("status").isNotNull() & F.col("_s").isNotNull())
    windows = g.groupBy("env", (F.col("_s") - F.pmod("_s", F.lit(width))).alias("_w")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status").try_cast("int") >= 400).alias("_e")
    )
    hot = windows.filter((F.col("_n") >= min_with_status) & (F.col("_e") / F.col("_n") >= min_error_share)).select(
        "env", "_w", F.lit(True).alias("hot")
    )
    svc = timed_lines(spark, base, width).filter(F.col("log_type") == "service")
    per_window = template_counts(svc, catalog(spark, base), ["env", "start"]).withColumnRenamed("start", "_w")
    flagged = per_window.join(hot, ["env", "_w"], "left").withColumn("hot", F.coalesce("hot", F.lit(False)))
    per_template = flagged.groupBy("env", "template_id").agg(
        F.sum(F.when(F.col("hot"), F.col("lines")).otherwise(0)).alias("hot_lines"),
        F.sum(F.when(~F.col("hot"), F.col("lines")).otherwise(0)).alias("other_lines"),
    )
    w = Window.partitionBy("env")
    out = per_template.withColumn("hot_share", F.try_divide(F.col("hot_lines"), F.sum("hot_lines").over(w))).withColumn(
        "other_share", F.try_divide(F.col("other_lines"), F.sum("other_lines").over(w))
    )
    out = out.withColumn("lift", F.try_divide(F.col("hot_share"), F.nullif(F.col("other_share"), F.lit(0.0))))
    return out.filter(F.col("hot_lines") > 0).select(
        "env", "template_id", "hot_lines", "other_lines", "hot_share", "other_share", "lift"
    )


def compare_environments_wide(spark: SparkSession, base: str) -> DataFrame:
    """The environment comparison with one share column per environment.

    One row per (log_type, template_id); each environment present becomes a
    column holding the template's share of that environment's lines (0 where
    absent).  Environments are few, so the pivot's column list is small.
    """
    long = compare_environments(spark, base)
    wide = long.groupBy("log_type", "template_id").pivot("env").agg(F.first("share"))
    envs = [c for c in wide.columns if c not in ("log_type", "template_id")]
    return wide.na.fill(0.0, envs)
