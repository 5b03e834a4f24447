"""Masking, tokens and distinct lines: the inputs mining and matching work on.

Masks are chains of ``regexp_replace`` evaluated in the JVM.  Collapsing
records into distinct lines is one aggregate that combines map-side, so a
line repeated millions of times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.routing import route_key
from logsift.functions.text import ENVOY, ENVOY_SUFFIX, SERVICE, SERVICE_SUFFIX, is_usable, join_tokens, mask, tokenize
from logsift.operators.ranking import with_share
from logsift.operators.records import distinct_lines, usable_records, with_masked_lines
from logsift.plans.common import records
from logsift.sources.tables import load_table


def _usable_of_type(spark: SparkSession, base: str, suffix: str, log_type: str) -> DataFrame:
    df = records(spark, base)
    return df.filter(F.col("log_name").endswith(suffix) & is_usable("value")).withColumn("log_type", F.lit(log_type))


def mask_envoy_values(spark: SparkSession, base: str) -> DataFrame:
    """Gateway values with trace ids, addresses, IPs and numbers masked."""
    df = _usable_of_type(spark, base, ENVOY_SUFFIX, ENVOY)
    return df.select("source_file", "file_row", mask("value", "envoy").alias("masked"))


def mask_service_values(spark: SparkSession, base: str) -> DataFrame:
    """Service values with colour codes removed and trace ids and numbers masked."""
    df = _usable_of_type(spark, base, SERVICE_SUFFIX, SERVICE)
    return df.select("source_file", "file_row", mask("value", "service").alias("masked"))


def mask_service_detailed(spark: SparkSession, base: str) -> DataFrame:
    """Service values under the detailed preset of the service report."""
    df = _usable_of_type(spark, base, SERVICE_SUFFIX, SERVICE)
    return df.select("source_file", "file_row", mask("value", "service_detailed").alias("masked"))


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "text_lines")


def mask_generic_lines(spark: SparkSession, base: str) -> DataFrame:
    """Plain text lines with IPs and every digit run masked."""
    df = text_lines(spark, base).filter(is_usable("value"))
    return df.select("file_name", "line_no", mask("value", "generic").alias("masked"))


def tokenize_masked_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each usable typed record masked by its type, as tokens and canonical line."""
    df = with_masked_lines(usable_records(records(spark, base)))
    return df.select("source_file", "file_row", "log_type", "tokens", F.col("n_tokens").cast("int"), "line")


def distinct_masked_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct masked lines per log type with weight and first position."""
    lines = with_masked_lines(usable_records(records(spark, base)))
    out = distinct_lines(lines, by=["log_type"])
    return out.select("log_type", "line", F.col("n_tokens").cast("int"), "weight", "first_file", "first_row")


def plain_line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Plain text lines generic-masked and tokenized."""
    df = text_lines(spark, base)
    tokens = tokenize(mask("value", "generic"))
    return df.select("file_name", "line_no", tokens.alias("tokens")).select(
        "file_name", "line_no", "tokens", F.size("tokens").alias("n_tokens"), join_tokens("tokens").alias("line")
    )


def plain_distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct generic-masked plain lines with weight and first position."""
    out = distinct_lines(plain_line_tokens(spark, base), by=[], order=["file_name", "line_no"],
                         first_names=["first_file", "first_line"])
    return out.select("line", F.col("n_tokens").cast("int"), "weight", "first_file", "first_line")


def route_keys(spark: SparkSession, base: str, depths: tuple[int, ...] = (4, 5)) -> DataFrame:
    """Routing keys of each distinct masked line at the given depths."""
    lines = distinct_masked_lines(spark, base).select("log_type", "line")
    tokens = F.split("line", " ")
    per_depth = [
        lines.select("log_type", "line", F.lit(d).alias("depth"), route_key(tokens, d).alias("route")) for d in depths
    ]
    out = per_depth[0]
    for other in per_depth[1:]:
        out = out.unionByName(other)
    return out


def token_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct lines and row share per log type and token count."""
    lines = with_masked_lines(usable_records(records(spark, base)))
    per_line = lines.groupBy("log_type", "line").agg(
        F.max("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("rows")
    )
    per_len = per_line.groupBy("log_type", "n_tokens").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    per_len = per_len.select("log_type", F.col("n_tokens").cast("int"), "rows", "distinct_lines")
    return with_share(per_len, "rows", ["log_type"], "row_share")


def approx_distinct_lines(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct masked lines per environment and log type (HyperLogLog++); exact rows."""
    lines = with_masked_lines(usable_records(records(spark, base)))
    has_tokens = F.col("n_tokens") > 0
    out = lines.groupBy("env", "log_type").agg(
        F.approx_count_distinct(F.when(has_tokens, F.col("line")), rsd).alias("approx_lines"),
        F.count_if(has_tokens).alias("rows"),
    )
    return out.filter(F.col("rows") > 0)
