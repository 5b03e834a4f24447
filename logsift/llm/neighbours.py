"""Nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree grows with the vectors, a level at a time: each node that holds too many is split
around centres fitted to a bounded sample of its own vectors.  Leaves so stay of about one
size, whatever the number of vectors.  Only centres come to Spark's driver.

A query walks the tree best bin first: a priority queue holds the branches seen so far, and
the one with the nearest centre is opened next.  How many leaves a query visits is
calibrated: some queries are answered exactly, against all vectors, and the visits are
widened until the leaves visited hold the wanted share of the exact answers.  A query whose
leaves hold too few vectors for a full answer goes on to further leaves.  Queries travel to
whole branches, with the list of leaves to open there, and not to every leaf by itself.

Vectors get one more coordinate that brings them all to one length.  The nearest vector
by distance is then the one with the largest inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import stored

#: Vectors that a leaf holds at most, branches of a node, and vectors that shape a node's branches.
LEAF, BRANCHES, SAMPLE = 512, 16, 4096
#: Queries that calibrate the search, on average, and the share of exact neighbours asked for.
CALIBRATION, RECALL = 200, 0.97
#: Vectors, and queries, that meet in one group at most, on average.
_GROUP = 8192


class Tree:
    """Nodes are numbered, the root is 0; a node without ``children`` is a leaf.

    ``centres`` has for each node the centres of its children, one a row.
    """

    def __init__(self) -> None:
        self.children: list[range] = [range(0)]
        self.centres: list[np.ndarray] = [np.zeros((0, 0))]

    def split(self, leaf: int, centres: np.ndarray) -> None:
        self.children[leaf], self.centres[leaf] = range(len(self.children), len(self.children) + len(centres)), centres
        self.children += [range(0)] * len(centres)
        self.centres += [np.zeros((0, 0))] * len(centres)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at each level."""
        leaves, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                leaves[rows] = node
                continue
            nearest = _nearest(vectors[rows], self.centres[node])
            waiting += [(c, rows[nearest == i]) for i, c in enumerate(self.children[node]) if (nearest == i).any()]
        return leaves

    def branches(self, sizes: dict[int, int], most: int) -> dict[int, int]:
        """The branch of each leaf: the highest one below the root whose leaves hold at most ``most``."""
        held = [sizes.get(node, 0) for node in range(len(self.children))]
        for node in reversed(range(len(held))):  # children have higher numbers than their parent
            held[node] += sum(held[c] for c in self.children[node])
        found, waiting = {}, [(c, None) for c in self.children[0]] or [(0, None)]
        while waiting:
            node, branch = waiting.pop()
            branch = node if branch is None and (held[node] <= most or not self.children[node]) else branch
            if not self.children[node]:
                found[node] = branch
            waiting += [(c, branch) for c in self.children[node]]
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            far = ((self.centres[node] - query) ** 2).sum(axis=1)
            for branch in zip(far.tolist(), self.children[node], strict=True):
                heapq.heappush(queue, branch)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` centres by k-means; one if the vectors are all alike."""
    centres = vectors[np.random.default_rng(3).choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(8):
        nearest = _nearest(vectors, centres)
        centres = np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return centres


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that makes them all as long as the longest."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query, ties to the smaller id; a repeated id counts once.

    If the queries have ``leaves``, only rows of those leaves count.
    """
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        rows = rows.drop_duplicates("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), _stack(rows["vector"])
        names, leaf = np.unique(rows["leaf"], return_inverse=True) if "leaves" in queries else (None, None)
        for at in range(0, len(queries), 128):
            some = queries.iloc[at : at + 128]
            own = _stack(some["vector"])
            close = own @ vectors.T
            for i, query in enumerate(some["query_id"]):
                if leaf is not None:
                    close[i, ~np.isin(names, some["leaves"].iloc[i])[leaf]] = -np.inf
                close[i, ids == query] = -np.inf
                count = min(k, len(ids))
                edge = np.partition(close[i], len(ids) - count)[len(ids) - count]
                # Products of one row do not depend on its place in the block, as those of a matrix may.
                near = np.flatnonzero((close[i] >= edge - 1e-9 * (1 + abs(edge)) if edge > -np.inf else close[i] > -np.inf))
                exact = (vectors[near] * own[i]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[near][best].tolist()
                out["score"] += exact[best].tolist()
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


_FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has a direction: finite, complete and not zero."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).cast("long").alias("vec_id"), values.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k nearest of all ``vectors`` for a bounded set of ``queries`` (query_id, vector)."""
    asked = queries.toPandas()

    def search(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            yield _best(asked, block, k)

    return _ranked(vectors.mapInPandas(search, _FOUND), k)


def grow_tree(vectors: DataFrame, longest: float, most: int = LEAF) -> Tree:
    """A tree whose leaves hold at most ``most`` of the vectors each, but for copies of one vector."""
    tree, whole = Tree(), set()
    while True:
        sizes = _placed(vectors, tree, longest).groupBy("leaf").count().where(F.col("count") > most)
        large = {r["leaf"]: r["count"] for r in sizes.collect() if r["leaf"] not in whole}
        if not large:
            return tree
        centres: dict[int, list] = {leaf: [] for leaf in large}
        for row in _fit_branches(vectors, tree, large, longest, most).collect():
            centres[row["leaf"]].append(row["centre"])
        for leaf, own in centres.items():
            if len(own) > 1:
                tree.split(leaf, np.array(own))
            else:
                whole.add(leaf)


def _fit_branches(vectors: DataFrame, tree: Tree, large: dict[int, int], longest: float, most: int) -> DataFrame:
    """(leaf, centre): the branches to come of the leaves in ``large``, which has their sizes."""

    def pick(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """An even share of each large leaf's vectors, chosen by their ids."""
        for block in filter(len, blocks):
            lifted = _lifted(_stack(block["vector"]), longest)
            leaves = tree.place(lifted)
            chance = np.array([SAMPLE / large[leaf] if leaf in large else 0.0 for leaf in leaves.tolist()])
            spread = block["vec_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            picked = np.flatnonzero(spread / 2.0**64 < chance)
            yield pd.DataFrame({"leaf": leaves[picked], "vector": list(lifted[picked])})

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        centres = _centres(_stack(rows["vector"]), min(BRANCHES, math.ceil(2 * large[key[0]] / most)))
        return pd.DataFrame({"leaf": key[0], "centre": list(centres)})

    picked = vectors.mapInPandas(pick, "leaf long, vector array<double>")
    return picked.groupBy("leaf").applyInPandas(fit, "leaf long, centre array<double>")


def _placed(vectors: DataFrame, tree: Tree, longest: float) -> DataFrame:
    """``vectors`` with the ``leaf`` of each."""

    def place(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            yield block.assign(leaf=tree.place(_lifted(_stack(block["vector"]), longest)) if len(block) else [])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInPandas(place, f"vec_id long, vector {kind}, leaf long")


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of every row that ``is_query`` picks.

    ``score`` is the inner product in double precision; ties go to the smaller id, and a
    query does not find its own id.  Rows with a null id, or a vector that is null, zero
    or holds a null or a number that is not finite, take no part.  Vectors must have one
    length.  Repeated ids count once.  A query has fewer than ``k`` results only if there are
    no more vectors.  Without vectors there are no results.
    """
    vectors = usable_vectors(rows, key, vector)
    queries = usable_vectors(rows.where(is_query), key, vector).withColumnRenamed("vec_id", "query_id").dropDuplicates(["query_id"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    (count, longest), asked = vectors.agg(F.count("*"), F.max(length)).first(), queries.count()
    if not count or not asked:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = grow_tree(vectors, longest)
    # Of equal vectors those with the smallest ids win all ties, so more copies than these are never found.
    copies = Window.partitionBy("leaf", "vector").orderBy("vec_id")
    placed = _placed(vectors, tree, longest).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).distinct().drop("copy")
    placed = stored(placed, "placed")
    leaf_of = placed.select("vec_id", "leaf")

    # Calibration: in which visit does a query reach the leaf of each exact neighbour?
    tried = queries.sample(min(1.0, CALIBRATION / asked), seed=9).union(queries.limit(1)).dropDuplicates(["query_id"]).cache()
    truth = exact_neighbours(tried, vectors, k).join(leaf_of, "vec_id").select("query_id", "leaf").toPandas()
    visits = {q: {leaf: i for i, leaf in enumerate(tree.visit(np.append(v, 0.0)))} for q, v in tried.toPandas().itertuples(index=False)}
    tried.unpersist()
    needed = sorted(visits[q][leaf] + 1 for q, leaf in truth.itertuples(index=False))
    width = needed[math.ceil(recall * len(needed)) - 1] if needed else 1

    # An id repeated with other vectors may be in several leaves, and counts in one of them.
    ids_in = {r["leaf"]: r["count"] for r in leaf_of.groupBy("vec_id").agg(F.min("leaf").alias("leaf")).groupBy("leaf").count().collect()}
    branch_of = tree.branches(ids_in, _GROUP)

    def leaves_for(query: np.ndarray) -> dict[int, list[int]]:
        """By branch: the calibrated number of leaves, and more until they hold ``k`` vectors besides the query's own."""
        leaves, opened, ids = {}, 0, 0
        for leaf in tree.visit(np.append(query, 0.0)):
            if opened >= width and ids > k:
                break
            leaves.setdefault(branch_of[leaf], []).append(leaf)
            opened, ids = opened + 1, ids + ids_in.get(leaf, 0)
        return leaves

    def walk(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            for at in range(0, len(block), 256):
                some = block.iloc[at : at + 256]
                found = [leaves_for(v) for v in some["vector"]]
                out = some.loc[some.index.repeat([len(f) for f in found])]
                yield out.assign(branch=[b for f in found for b in f], leaves=[own for f in found for own in f.values()])

    kind = queries.schema["vector"].dataType.simpleString()
    asked_branches = stored(queries.mapInPandas(walk, f"query_id long, vector {kind}, branch long, leaves array<long>"), "queries")
    # Where very many queries visit a branch, they are split, and each part meets the branch's vectors.
    crowded = asked_branches.groupBy("branch").count().where(F.col("count") > _GROUP)
    parts = crowded.select("branch", F.ceil(F.col("count") / _GROUP).alias("parts"))

    def with_parts(df: DataFrame) -> DataFrame:
        return df.join(parts, "branch", "left").na.fill(1, ["parts"])

    left = with_parts(asked_branches).withColumn("part", F.pmod(F.xxhash64("query_id"), "parts")).drop("parts")
    branches = rows.sparkSession.createDataFrame(list(branch_of.items()), "leaf long, branch long")
    right = with_parts(placed.join(branches, "leaf")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    groups = left.groupBy("branch", "part").cogroup(right.groupBy("branch", "part"))
    return _ranked(groups.applyInPandas(lambda a, b: _best(a, b, k), _FOUND), k)
