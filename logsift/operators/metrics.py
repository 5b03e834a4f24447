"""Mining metrics as DataFrame operators.

- ``mining_summary``: lines, templates and compression ratio per group.
- ``wildcard_ratio``: count-weighted share of ``<*>`` positions per group.
- ``top_k_coverage``: percentage of mined lines in the ``k`` largest templates.
- ``log_counts``: lines per log type and file, per log type, and overall.

All are single aggregates (plus a per-group top-k window for coverage) over
template or record rows, so they combine map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.routing import wildcards
from logsift.functions.text import split_template


def mining_summary(lines: DataFrame, templates: DataFrame, by: Sequence[str] = ("log_type",),
                   count: str = "count") -> DataFrame:
    """Per group: ``total_lines`` (all input rows), ``templates`` and ``compression_ratio``.

    ``compression_ratio`` = total lines / templates rounded to one place, 0
    when there is no template.  ``mined_lines`` is the templates' summed count.
    """
    by = list(by)
    t = templates.groupBy(*by).agg(F.count(F.lit(1)).alias("templates"), F.sum(count).alias("mined_lines"))
    n = lines.groupBy(*by).agg(F.count(F.lit(1)).alias("total_lines"))
    out = n.join(t, by, "left").na.fill(0, ["templates", "mined_lines"])
    ratio = F.coalesce(F.round(F.try_divide(F.col("total_lines").cast("double"), F.col("templates")), 1), F.lit(0.0))
    return out.withColumn("compression_ratio", ratio)


def wildcard_share(template: str = "template", count: str = "count") -> Column:
    """Σ(count × wildcards) / Σ(count × tokens) over the templates of a group, 0 when empty."""
    toks = split_template(template)
    num = F.sum(F.col(count) * wildcards(toks))
    return F.coalesce(F.try_divide(num.cast("double"), F.sum(F.col(count) * F.size(toks))), F.lit(0.0))


def wildcard_ratio(templates: DataFrame, by: Sequence[str] = ("log_type",), template: str = "template",
                   count: str = "count", name: str = "wildcard_ratio") -> DataFrame:
    """The wildcard share of each group's templates."""
    return templates.groupBy(*by).agg(wildcard_share(template, count).alias(name))


def top_k_coverage(templates: DataFrame, by: Sequence[str] = ("log_type",), k: int = 5, count: str = "count") -> DataFrame:
    """Percentage of all counted lines that the ``k`` largest templates hold, per group."""
    w = Window.partitionBy(*by).orderBy(F.col(count).desc())
    ranked = templates.withColumn("_r", F.row_number().over(w))
    out = ranked.groupBy(*by).agg(
        F.sum(F.when(F.col("_r") <= k, F.col(count)).otherwise(0)).alias("_top"), F.sum(count).alias("_all")
    )
    return out.select(*by, (F.lit(100.0) * F.col("_top") / F.col("_all")).alias("coverage_pct"))


def log_counts(records: DataFrame, by: Sequence[str] = ("log_type", "source_file")) -> DataFrame:
    """Rows per log type and file, per log type (file NULL) and overall (both NULL)."""
    return records.rollup(*by).agg(F.count(F.lit(1)).alias("lines"))


def percentiles(rows: DataFrame, by: Sequence[str], value: str, names: dict[str, int]) -> DataFrame:
    """Per group the smallest value that at least so many percent don't exceed, one column per entry of ``names``.

    Also ``values`` (how many), ``smallest``, ``largest`` and ``total``.  Exact: equal values
    are counted first, so what is put in order are different values, not rows.
    """
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    ranked = counts.withColumn("_upto", F.sum("_n").over(group.orderBy(value))).withColumn("_all", F.sum("_n").over(group))
    found = [F.min(F.when(100 * F.col("_upto") >= p * F.col("_all"), F.col(value))).alias(name) for name, p in names.items()]
    return ranked.groupBy(*by).agg(
        *found, F.sum("_n").alias("values"), F.min(value).alias("smallest"), F.max(value).alias("largest"), F.sum(F.col(value) * F.col("_n")).alias("total")
    )
