"""Merkle manifest of a dataset: a digest for all rows, and a proof for each row.

Rows of one group form a tree of digests in the order of their key: every run of
``arity`` nodes becomes their parent, until one node, the group's root, remains.  The
groups' roots form one more tree, whose root stands for the whole dataset.

Each level is one self-join.  A node computes the numbers of its siblings, which is an
exclusive or in a binary tree and a shift of its slot otherwise, and sends its digest
there.  Then every node knows its run, and those in slot 0 emit the parents.  No task
ever sees more than one run of a group at once, so a group can have any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import number_rows, stored

ARITY = 8
_PATH = "array<struct<slot:int,siblings:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row: per value its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its ``path``."""

    def parent(own: Column, step: Column) -> Column:
        left = step["slot"] * 64
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), left), own, F.substring(step["siblings"], left + 1, F.length(step["siblings"]))), 256)

    return F.aggregate(path, digest, parent)


def _siblings(number: Column, arity: int) -> Column:
    """The numbers that the other nodes of a full run have."""
    if arity == 2:
        return F.array(number.bitwiseXOR(F.lit(1)))
    slot = number % arity
    return F.array(*(number - slot + (slot + shift) % arity for shift in range(1, arity)))


def _meet_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``siblings``, the digests of the rest of the run from left to right."""
    sent = nodes.select(
        "tree", F.explode(_siblings(F.col("number"), arity)).alias("number"), F.struct(F.col("number").alias("from"), "digest").alias("sibling")
    )
    rest = [c for c in nodes.columns if c not in ("tree", "number")]
    met = nodes.join(sent, ["tree", "number"], "left").groupBy("tree", "number")
    siblings = F.array_join(F.transform(F.sort_array(F.collect_list("sibling")), lambda s: s["digest"]), "")
    return met.agg(*(F.first(c).alias(c) for c in rest), siblings.alias("siblings"))


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees up to their roots, and the roots with the ``height`` they stand at.

    ``nodes`` has tree, number, size (of the tree at this level) and digest; further
    columns stay in the lowest level.
    """
    levels, roots = [], [nodes.where("size = 1").withColumn("height", F.lit(0))]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(stored(_meet_siblings(nodes.where("size > 1"), arity), "merkle-level"))
        nodes = levels[-1].where(F.col("number") % arity == 0).select(
            "tree",
            F.floor(F.col("number") / arity).alias("number"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat("digest", "siblings"), 256).alias("digest"),
        )
        largest = -(-largest // arity)
        roots.append(nodes.where("size = 1").withColumn("height", F.lit(len(levels))))
    return levels, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), roots)


def _descend(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The lowest nodes, each with its tree's ``subroot`` and ``root`` and its ``path`` up to the root."""
    known = ["subroot", "root", "path"]
    above = roots.where(F.col("height") == len(levels)).drop("height")
    for height in reversed(range(len(levels))):
        parents = above.select("tree", F.col("number").alias("parent"), *known[:2], F.col("path").alias("rest"))
        step = F.struct((F.col("number") % arity).cast("int").alias("slot"), "siblings")
        nodes = levels[height].withColumn("parent", F.floor(F.col("number") / arity)).join(parents, ["tree", "parent"])
        nodes = nodes.withColumn("path", F.concat(F.array(step), "rest")).drop("parent", "rest", "siblings")
        above = nodes.unionByName(roots.where(F.col("height") == height).drop("height"), allowMissingColumns=True)
    return above


def prove_rows(rows: DataFrame, digest: str, key: str, group: str, arity: int = ARITY) -> DataFrame:
    """``rows`` with the digests ``subroot`` (their group's) and ``root`` and the ``path`` to it.

    ``path`` lists, from the row upwards, the row's slot in its run and its siblings'
    digests as one text; :func:`fold_proof` follows it.  Rows of a group are taken by
    ``key``, then by ``digest``; groups by UTF-8 bytes.  Null groups form one group, the
    first.  A run of one node still becomes a parent; a tree of one row is its own root.
    Columns with the names of the new ones are replaced.  No rows give no rows.
    """
    own = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # A mark before each name keeps the null group apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), F.col(key).alias("key"), F.struct(*own).alias("row"))
    leaves = stored(number_rows(leaves, ["tree"], ["key", "digest"], "number").drop("key"), "merkle-leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    levels, roots = _climb(leaves.join(sizes, "tree"), arity)
    roots = stored(roots, "merkle-roots")

    tops = number_rows(roots.select("tree", "digest"), [], ["tree"], "number")
    tops = stored(tops.select(F.lit("").alias("tree"), "number", "digest", F.col("tree").alias("group")), "merkle-tops")
    top_levels, top = _climb(tops.withColumn("size", F.lit(tops.count())), arity)
    top = top.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "path": F.array().cast(_PATH)})
    found = _descend(top_levels, top, arity).select(F.col("group").alias("tree"), "root", "path")
    roots = roots.join(found, "tree").withColumn("subroot", F.col("digest"))
    return _descend(levels, roots, arity).select("row.*", "subroot", "root", "path")
