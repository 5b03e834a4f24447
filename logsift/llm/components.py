"""Connected components of an edge table, by alternating star contractions.

Each pass first links every node's larger neighbours to its smallest one, then
links every node and its smaller neighbours to the smallest.  Depth shrinks
geometrically, so a handful of passes suffices, and the edge table never grows
beyond its first size.  Only joins and minimum aggregates are used: a hub's edges
are spread by partial aggregation and by splitting of skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.storage import cut_lineage


def _smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _contract(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    ends = [F.struct(F.col(end).alias("u"), F.col("m").alias("v")) for end in ("u", "v")]
    small = _smallest(large).select(F.explode(F.array(*ends)).alias("e"))
    return small.select("e.u", "e.v").where("u <> v").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Null ends and self-links are ignored; repeated edges count once; no edges give
    no rows.  Nodes may be of any ordered type.
    """
    state = cut_lineage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before, state = now, cut_lineage(_contract(state))
    nodes = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionByName(roots)
