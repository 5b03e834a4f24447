"""Record-level operators: typing, usability, event time, masked lines.

The raw record table has the columns ``log_id, timestamp, cmdb_id,
log_name, value, env, source_file, file_row``.  Everything here is a narrow
transformation (no shuffle) except :func:`distinct_lines`, whose aggregate
combines map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import (
    TYPE_PRESETS,
    classify,
    epoch_seconds,
    is_usable,
    join_tokens,
    mask,
    mask_by_type,
    strip_value,
    tokenize,
)

RECORD_COLUMNS = ("log_id", "timestamp", "cmdb_id", "log_name", "value", "env", "source_file", "file_row")
FILE_ORDER = ("source_file", "file_row")


def with_log_type(df: DataFrame, rule: str = "suffix", name: str = "log_name") -> DataFrame:
    """Add ``log_type`` under a classification rule (``suffix``, ``substring``, ``default``)."""
    return df.withColumn("log_type", classify(name, rule))


def drop_null_values(df: DataFrame, columns=("log_name", "value")) -> DataFrame:
    """The needed columns of rows whose value is present (a short CSV row reads as NULL)."""
    return df.select(*columns).filter(F.col("value").isNotNull())


def typed_records(df: DataFrame, rule: str = "suffix") -> DataFrame:
    """Rows whose stream name gives a known log type, with ``log_type``."""
    return with_log_type(df, rule).filter(F.col("log_type").isNotNull())


def usable_records(df: DataFrame, rule: str = "suffix") -> DataFrame:
    """Typed rows whose value is present and not blank."""
    return typed_records(df, rule).filter(is_usable("value"))


def drop_unusable_values(df: DataFrame, rule: str = "suffix") -> DataFrame:
    """Usable typed rows with the value stripped of surrounding white space."""
    return usable_records(df, rule).withColumn("value", strip_value("value"))


def filter_log_type(df: DataFrame, log_type: str, match: str = "suffix", name: str = "log_name") -> DataFrame:
    """Keep rows of one log type, matched by suffix or by substring."""
    rule = {"suffix": "suffix", "substring": "substring"}[match]
    return df.filter(classify(name, rule) == F.lit(log_type))


def with_event_time(df: DataFrame, source: str = "timestamp") -> DataFrame:
    """Add ``ts``: the epoch-seconds string as a UTC timestamp, else NULL."""
    return df.withColumn("ts", F.timestamp_seconds(epoch_seconds(source)))


def with_masked_lines(
    df: DataFrame,
    preset: str | Sequence[tuple[str, str]] | None = None,
    value: str = "value",
    type_col: str = "log_type",
) -> DataFrame:
    """Add ``masked``, ``tokens``, ``n_tokens`` and the canonical ``line``.

    Without ``preset`` each row is masked with its log type's preset.
    """
    masked = mask_by_type(value, type_col, TYPE_PRESETS) if preset is None else mask(value, preset)
    return (
        df.withColumn("masked", masked)
        .withColumn("tokens", tokenize("masked"))
        .withColumn("n_tokens", F.size("tokens"))
        .withColumn("line", join_tokens("tokens"))
    )


def distinct_lines(
    lines: DataFrame,
    by: Sequence[str] = ("log_type",),
    order: Sequence[str] = FILE_ORDER,
    first_names: Sequence[str] = ("first_file", "first_row"),
    keep_empty: bool = False,
) -> DataFrame:
    """Collapse rows into distinct ``(by..., line)`` with weight and first position.

    ``weight`` counts rows (repeated rows too); the first position is the
    smallest ``order`` tuple, and is left out when ``order`` is empty (raw CSV
    rows have no position).  Empty lines are dropped after the aggregate, so
    the masking chain is evaluated once per row.
    """
    first = [F.min(F.struct(*[F.col(c) for c in order])).alias("_first")] if order else []
    out = lines.groupBy(*by, "line").agg(
        F.max("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("weight"), *first
    )
    if not keep_empty:
        out = out.filter(F.col("n_tokens") > 0)
    cols = [F.col(c) for c in by] + [F.col("line"), F.col("n_tokens"), F.col("weight")]
    cols += [F.col("_first")[c].alias(n) for c, n in zip(order, first_names)]
    return out.select(*cols)
