"""Mining jobs over the record table and plain text lines.

- ``template_mining_job``: the distributed miner (collapse, shard fold, merge).
- ``early_lines_template_mining``: mining in which early lines lead, not frequent ones.
- ``service_template_ranking``: detailed service masks, top 20 templates and coverage.
- ``parameter_sweep_job``: every grid setting mined in one job.
- ``plain_text_mining_job``: plain storage-node lines, generic masks.
- ``mine_csv_folder``: raw log CSV files in, one template file per log type out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import ENVOY, SERVICE, SERVICE_SUFFIX, epoch_seconds, is_usable
from logsift.operators import metrics
from logsift.operators.mining import (
    DEFAULT_SHARDS,
    merge_templates,
    mine_templates_in_order,
    mine_templates_with_members,
    partial_templates,
)
from logsift.operators.matching import broadcast_if_small
from logsift.operators.ranking import rank_within, top_k
from logsift.operators.records import FILE_ORDER, distinct_lines, typed_records, usable_records, with_masked_lines
from logsift.plans.common import records
from logsift.plans.lines import plain_line_tokens
from logsift.sources.sinks import write_counts_by, write_sweep, write_templates
from logsift.sources.storage import cut_lineage
from logsift.sources.tables import load_table, read_logs


def merged_order() -> list:
    """Count descending, then template, token count and id: a total order on merged templates."""
    return [F.col("count").desc(), F.col("template"), F.col("n_tokens"), F.col("template_id")]


def masked_lines(spark: SparkSession, base: str) -> DataFrame:
    return with_masked_lines(usable_records(records(spark, base)))


def template_mining_job(
    spark: SparkSession,
    base: str,
    depth: int = 5,
    max_children: int = 100,
    st: float = 0.5,
    auto_st: bool = False,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Merged templates per log type, ranked by count (the flagship miner)."""
    lines = distinct_lines(masked_lines(spark, base), by=["log_type"])
    parts = partial_templates(lines, ["log_type"], shards, depth, max_children, st, auto_st)
    merged = merge_templates(parts, ["log_type"], shards=shards)
    ranked = rank_within(merged, ["log_type"], merged_order())
    return ranked.select("log_type", F.col("rank").cast("int"), "n_tokens", "template_id", "template", "count")


def mined_template_labels(
    spark: SparkSession, base: str, depth: int = 5, max_children: int = 100, st: float = 0.5,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Each record (copies collapsed) with the merged template the distributed miner put its line in.

    Templates are identified by ``(log_type, n_tokens, template_id)``.  Lines
    without tokens have no template.  Records meet the line membership
    through an equi-join on ``(log_type, line)``; a line that is a third of
    all rows is split by adaptive skew-join handling, never collected.
    """
    masked = masked_lines(spark, base)
    lines = distinct_lines(masked, by=["log_type"])
    templates, members = mine_templates_with_members(lines, ["log_type"], shards, depth, max_children, st)
    recs = masked.select("source_file", "file_row", "log_id", "env", "cmdb_id", "log_type", "timestamp", "line", "n_tokens")
    labelled = recs.join(members.drop("n_tokens"), ["log_type", "line"], "left")
    # Copies of a record give equal rows; they are collapsed on the narrow output.
    labels = labelled.select(
        "source_file", "file_row", "log_id", "env", "cmdb_id", "log_type",
        F.timestamp_seconds(epoch_seconds("timestamp")).alias("ts"), F.col("n_tokens").cast("int"), "template_id",
    ).distinct()
    texts = templates.select("log_type", "n_tokens", "template_id", "template")
    return labels.join(texts, ["log_type", "n_tokens", "template_id"], "left").select(
        "source_file", "file_row", "log_id", "env", "cmdb_id", "log_type", "ts", "n_tokens", "template_id", "template"
    )


def write_template_files(templates: DataFrame, out: str) -> None:
    """``count<TAB>template`` files, one folder per log type, largest first."""
    write_counts_by(templates, out, ["log_type"], order=merged_order())


def partial_template_mining(spark: SparkSession, base: str, shards: int = DEFAULT_SHARDS, auto_st: bool = False) -> DataFrame:
    """Per-shard templates of distinct weighted lines, with count and final threshold."""
    lines = distinct_lines(masked_lines(spark, base), by=["log_type"])
    parts = partial_templates(lines, ["log_type"], shards, auto_st=auto_st)
    return parts.select("log_type", "shard", "n_tokens", "ordinal", "template", "count", "st")


def adaptive_threshold_mining(spark: SparkSession, base: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Per-shard templates mined with thresholds that rise as clusters absorb mismatches."""
    return partial_template_mining(spark, base, shards, auto_st=True)


def early_lines_template_mining(
    spark: SparkSession, base: str, depth: int = 5, max_children: int = 100, st: float = 0.5, auto_st: bool = False
) -> DataFrame:
    """Merged templates of each type, mined in file order: ``template_id`` follows first appearance in the shards."""
    out = mine_templates_in_order(masked_lines(spark, base), FILE_ORDER, ["log_type"], depth, max_children, st, auto_st)
    return out.select("log_type", "n_tokens", "template_id", "template", "count")


def service_template_ranking(spark: SparkSession, base: str, k: int = 20, coverage_k: int = 5) -> DataFrame:
    """Top ``k`` service templates mined in file order at depth 4, st 0.4, with top-5 coverage.

    Service lines get the detailed masks.  ``coverage_pct`` is the percentage
    of mined lines in the ``coverage_k`` largest templates.
    """
    df = records(spark, base).filter(F.col("log_name").endswith(SERVICE_SUFFIX) & is_usable("value"))
    lines = with_masked_lines(df.withColumn("log_type", F.lit(SERVICE)), "service_detailed")
    mined = cut_lineage(mine_templates_in_order(lines, FILE_ORDER, ["log_type"], depth=4, max_children=100, st=0.4))
    top = top_k(mined, k, ["log_type"], merged_order())
    covered = top.filter(F.col("rank") <= coverage_k).agg(F.sum("count")).scalar()
    total = mined.agg(F.sum("count")).scalar()
    return top.select(
        F.col("rank").cast("int"), "template", "count", (F.lit(100.0) * covered / total).alias("coverage_pct")
    )


def validate_mining_grid(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid grid settings per log type; a NULL type stands for both."""
    grid = load_table(spark, base, "mining_grid")
    valid, _ = split_grid(grid)
    return valid


def rejected_grid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Grid rows that cannot be run, with the reason."""
    _, rejected = split_grid(load_table(spark, base, "mining_grid"))
    return rejected


def split_grid(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    st = F.col("st")
    reason = (
        F.when(st.isNull() | F.isnan(st), F.lit("missing_st"))
        .when((st < 0) | (st > 1), F.lit("st_out_of_range"))
        .when(F.col("depth") < 3, F.lit("depth_below_3"))
        .when(F.col("max_children") < 1, F.lit("max_children_below_1"))
    )
    marked = grid.withColumn("reason", reason)
    types = F.when(F.col("log_type").isNull(), F.array(F.lit(ENVOY), F.lit(SERVICE))).otherwise(F.array("log_type"))
    valid = marked.filter(F.col("reason").isNull()).select(
        F.explode(types).alias("log_type"), "depth", "st", "max_children", "auto_st"
    ).distinct()
    return valid, marked.filter(F.col("reason").isNotNull())


SETTING = ["depth", "st", "max_children", "auto_st"]


def parameter_sweep_job(spark: SparkSession, base: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Template count, compression ratio and wildcard ratio for every grid setting.

    Lines are masked and collapsed once; each line then meets the settings of
    its log type (an equi-join on the type against the small grid) and all
    settings are mined in one job, the setting being part of the group key.
    ``compression_ratio`` = usable lines / templates (rounded to 1 place),
    ``wildcard_ratio`` = count-weighted share of ``<*>`` positions (4 places).
    """
    # Masked once: totals come from the collapsed lines (the empty line included).
    collapsed = distinct_lines(masked_lines(spark, base), by=["log_type"], keep_empty=True)
    totals = collapsed.groupBy("log_type").agg(
        F.sum("weight").alias("total_lines"),
        F.sum(F.when(F.col("n_tokens") > 0, F.col("weight")).otherwise(0)).alias("mined_lines"),
    )
    lines = collapsed.filter(F.col("n_tokens") > 0)
    keys = [f"setting_{p}" for p in SETTING]
    grid = validate_mining_grid(spark, base).select("log_type", *[F.col(p).alias(k) for p, k in zip(SETTING, keys)])
    per_setting = lines.join(broadcast_if_small(grid, 100_000), "log_type")
    parts = partial_templates(per_setting, ["log_type"], shards, param_cols=dict(zip(SETTING, keys)))
    merged = merge_templates(parts, ["log_type", *keys], shards=shards)
    by = ["log_type", *keys]
    out = merged.groupBy(*by).agg(F.count(F.lit(1)).alias("num_templates"), metrics.wildcard_share().alias("wildcard_ratio"))
    out = out.join(totals, "log_type")
    compression = F.coalesce(F.round(F.try_divide(F.col("total_lines").cast("double"), F.col("num_templates")), 1), F.lit(0.0))
    return out.select(
        "log_type", *[F.col(k).alias(p) for p, k in zip(SETTING, keys)], "num_templates", "total_lines", "mined_lines",
        compression.alias("compression_ratio"), F.round("wildcard_ratio", 4).alias("wildcard_ratio"),
    )


def parameter_sweep_to_csv(spark: SparkSession, base: str, out: str) -> None:
    """Write the sweep as one CSV file with a header."""
    write_sweep(parameter_sweep_job(spark, base).orderBy("log_type", "depth", "st", "max_children", "auto_st"), out)


def plain_text_mining_job(
    spark: SparkSession, base: str, depth: int = 5, max_children: int = 5, st: float = 0.4
) -> DataFrame:
    """Plain text lines mined in file order with generic masks; template, count and st records."""
    lines = plain_line_tokens(spark, base).withColumn("log_type", F.lit("text"))
    out = mine_templates_in_order(lines, ["file_name", "line_no"], ["log_type"], depth, max_children, st)
    return out.select("n_tokens", "template_id", "template", "count", F.lit(st).alias("st"))


def export_plain_templates(spark: SparkSession, base: str, out: str) -> None:
    """Write the plain text templates as JSON lines."""
    write_templates(plain_text_mining_job(spark, base).select("template", "count", "st"), out, "json")


def mine_csv_folder(
    spark: SparkSession, paths: str | list[str], out: str, multi_line: bool = True, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Mine the log CSV files below ``paths``, write ``count<TAB>template`` files to ``out``, report totals.

    ``out`` gets one file per log type, largest template first.  Returns one
    row per log type, also for one without lines: ``total_lines`` (records
    with a value), ``mined_lines`` (those with a token), ``templates`` and
    ``compression_ratio`` (total lines / templates, 1 place).  Without
    ``multi_line`` a value ends at its first line break, and large files are
    read by many tasks instead of one each.
    """
    rows = typed_records(read_logs(spark, paths, multi_line)).filter(F.length("value") > 0)
    lines = cut_lineage(distinct_lines(with_masked_lines(rows), order=(), keep_empty=True))
    templates = cut_lineage(merge_templates(partial_templates(lines.filter("n_tokens > 0"), shards=shards), shards=shards))
    write_template_files(templates, out)
    totals = lines.groupBy("log_type").agg(
        F.sum("weight").alias("total_lines"), F.sum(F.when(F.col("n_tokens") > 0, F.col("weight"))).alias("mined_lines")
    )
    written = templates.groupBy("log_type").agg(F.count(F.lit(1)).alias("templates"))
    types = spark.range(1).select(F.explode(F.array(F.lit(ENVOY), F.lit(SERVICE))).alias("log_type"))
    found = types.join(totals, "log_type", "left").join(written, "log_type", "left").na.fill(0)
    ratio = F.round(F.try_divide(F.col("total_lines").cast("double"), F.col("templates")), 1)
    return found.withColumn("compression_ratio", F.coalesce(ratio, F.lit(0.0)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_MINING_GRID_SQL = """
SELECT DISTINCT t.log_type, depth, st, max_children, auto_st
FROM mining_grid,
     unnest(CASE WHEN mining_grid.log_type IS NULL THEN ['envoy', 'service'] ELSE [mining_grid.log_type] END) AS t(log_type)
WHERE st IS NOT NULL AND NOT isnan(st) AND st BETWEEN 0 AND 1 AND depth >= 3 AND max_children >= 1
"""
