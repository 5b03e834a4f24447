"""Positions in a total order without funnelling rows through one task.

``global_rank`` numbers rows 1..N in a sort order.  A window with no
partition would move every row into a single task; instead the rows are
range-partitioned and sorted by ``orderBy``, each row takes its position
inside its partition, and per-partition row counts (one small row per
partition) give each partition's offset.

``rank_within`` does the same per group, so a group holding most of the
rows is still numbered by many tasks.  ``top_k`` keeps the first ``k``
rows per group with ``row_number``, which Spark evaluates with a partial
top-k before its shuffle.  ``with_share`` divides by group totals from a
small table, so no task holds a whole group.

``global_rank`` and ``with_share`` save their input with ``checkpoint()``, so
the session needs ``spark.checkpoint.dir`` (shared storage on a cluster).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.sources.storage import cut_lineage


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # Sorted once and saved in the checkpoint folder: the offsets and the rows
    # below read the same partitions, and the input is not computed twice.
    sorted_df = sorted_df.checkpoint(eager=True)
    # monotonically_increasing_id is (partition id << 33) + position inside the partition.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + local + 1).cast("int"))
    return out.drop("_pid", "_mono", "_offset")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``by`` group in ``order``.

    For groups that are few and may be large, such as log types: their start
    positions form a small table that is broadcast.
    """
    by = list(by)
    ranked = global_rank(df, [*[F.col(c) for c in by], *order], "_g")
    starts = ranked.groupBy(*by).agg(F.min("_g").alias("_start"))
    out = ranked.join(F.broadcast(starts), by, "inner") if by else ranked.withColumn("_start", F.lit(1))
    return out.withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("int")).drop("_g", "_start")


def top_k(df: DataFrame, k: int, by: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, with their rank (``k=0`` keeps all)."""
    if k == 0:
        return rank_within(df, by, order, name) if by else global_rank(df, order, name)
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def rank_by_count(df: DataFrame, count: str = "count", text: str = "template") -> list[Column]:
    """The sort order of count-ranked outputs: count descending, then text."""
    return [F.col(count).desc(), F.col(text)]


def with_share(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Add ``name``: ``value`` divided by its total over the ``by`` group (use on aggregated rows).

    Null keys form a group of their own.
    """
    rows = cut_lineage(df)
    keys = {c: f"_of_{c}" for c in by}
    totals = rows.groupBy(*[F.col(c).alias(k) for c, k in keys.items()]).agg(F.sum(value).alias("_total"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()])
    return rows.join(totals, same).withColumn(name, F.col(value) / F.col("_total")).drop("_total", *keys.values())
