"""Stored intermediate tables, and places of rows in an order, without one task for a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.sources.storage import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the checkpoint folder and read again, so that it is computed once."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened by underscores where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}

    def free(name: str) -> str:
        return free(f"{name}_") if name.lower() in taken else name

    return [free(name) for name in names]


def number_rows(rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """``rows`` with ``name``: each row's place within its ``by`` group, from 0 without gaps.

    Rows follow ``order`` (ascending, nulls first); equal ones come in any order.  Nulls in
    ``by`` form a group of their own.  A column called ``name`` is replaced.  All rows are
    sorted together over many tasks, and a small table says where each task's share of a
    group begins, so a group may hold most of the rows.
    """
    own = F.struct(*(F.col(c) for c in rows.columns if c != name)).alias("row")
    group = F.struct(F.lit(0).alias("_"), *by).alias("group")
    keyed = rows.select(own, group, F.struct(F.lit(0).alias("_"), *order).alias("order"), F.monotonically_increasing_id().alias("tie"))
    placed = keyed.orderBy("group", "order", "tie").select("row", "group", F.monotonically_increasing_id().alias("at"))
    # The upper bits of ``at`` name the task that sorted the row, the lower ones its place there.
    placed = stored(placed, "numbered").withColumn("task", F.shiftright("at", 33))
    shares = placed.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("group").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select("group", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(shares, ["group", "task"]).select("row.*", (F.col("at") + F.col("shift")).alias(name))
