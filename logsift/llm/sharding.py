"""Shards chosen by a weighted hash tree of regions, racks and shards.

A row starts at the root.  At each level every branch draws a number from a hash of the
row's key and the branch's name, divided by the branch's weight, and the smallest draw
wins; so a branch gets rows in proportion to its weight.  A draw depends on nothing but
the key and that branch.  When a weight changes, rows only move into or out of that
branch, and never between branches whose weights stay as they are.

A shard that joins as a region of its own changes no other weight, so it takes rows only
into itself.  A shard put into an existing rack also draws rows to the rest of that rack.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import number_rows


class Branch(NamedTuple):
    """A region or rack with ``branches``, or a shard with its number and own weight.

    Draws depend on ``name``, so a branch keeps it for life, and no two may share one.
    """

    name: str
    branches: tuple[Branch, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(b.weight for b in self.branches) if self.branches else self.own_weight


def even_tree(shards: int, in_rack: int = 4, racks: int = 2) -> Branch:
    """Shards of equal weight: ``in_rack`` of them in a rack, and ``racks`` in a region."""
    leaves = [Branch(f"shard {i}", shard=i) for i in range(shards)]
    held = [Branch(f"rack {at}", tuple(leaves[at : at + in_rack])) for at in range(0, shards, in_rack)]
    return Branch("all", tuple(Branch(f"region {at}", tuple(held[at : at + racks])) for at in range(0, len(held), racks)))


def with_new_shard(tree: Branch, shard: int, weight: float = 1.0) -> Branch:
    """The tree with one more shard, as a region of its own."""
    leaf = Branch(f"shard {shard}", shard=shard, own_weight=weight)
    return tree._replace(branches=(*tree.branches, Branch(f"region of {leaf.name}", (leaf,))))


def shard_of(key: Column, tree: Branch) -> Column:
    """The shard of a key; all rows without a key share one shard.

    Branches of no weight get no rows.  The tree is part of the plan, so keep it to some
    thousands of shards.
    """
    nodes, levels = [tree], 1
    below: list[list[int]] = []
    depth = {tree.name: 1}
    for node in nodes:  # grows while it is walked
        levels = max(levels, depth[node.name])
        chosen = [b for b in node.branches if b.weight > 0]
        below.append(list(range(len(nodes), len(nodes) + len(chosen))) or [len(below)])
        nodes += chosen
        depth |= {b.name: depth[node.name] + 1 for b in chosen}
    if len(depth) < len(nodes) or not tree.weight:
        raise ValueError("branches need different names, and some shard needs a weight")

    def described(node: int) -> Column:
        return F.struct(F.lit(node).alias("node"), F.lit(nodes[node].name).alias("name"), F.lit(float(nodes[node].weight)).alias("weight"))

    choices = F.array(*(F.array(*map(described, own)) for own in below))

    def draw(branch: Column) -> Column:
        # 53 bits of the hash as a number between 0 and 1, never either of them.
        part = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.ln(part) / branch["weight"]).alias("draw"), branch["node"].alias("node"))

    at = F.lit(0)
    for _ in range(levels - 1):
        at = F.array_min(F.transform(F.get(choices, at), draw))["node"]
    return F.get(F.array(*(F.lit(n.shard).cast("int") for n in nodes)), at)


def place_rows(rows: DataFrame, tree: Branch, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    Slots follow the key.  Repeated rows share a shard and get a slot each.  Columns with
    the names of the two new ones are replaced.
    """
    return number_rows(rows.withColumn("shard", shard_of(F.col(key), tree)), ["shard"], [key], "slot")


def write_shards(rows: DataFrame, tree: Branch, path: str, key: str = "doc_id", files: int = 1) -> None:
    """Write ``rows`` to a new path, one folder ``shard=N`` per shard with up to ``files`` files each."""
    dealt = rows.withColumn("shard", shard_of(F.col(key), tree)).withColumn("_file", F.pmod(F.xxhash64(F.lit("file"), key), F.lit(files)))
    dealt.repartition("shard", "_file").drop("_file").write.partitionBy("shard").parquet(path)
