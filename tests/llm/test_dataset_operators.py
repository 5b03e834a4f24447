"""Shards, Merkle manifests and source differences against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.llm import divergence, merkle, sharding
from logsift.llm.tables import number_rows

SCHEMA = "doc_id long, text string, lang string, source string, row string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one language and source hold most, some rows repeat, and any value may be missing."""
    rng = random.Random(7)
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(90)] + ["Été", "ÉTÉ", "x1y", "漢字"]
    out = []
    for i in range(420):
        text = rng.choice([" ", ", ", "\n"]).join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(40)))
        lang = rng.choice(["en"] * 5 + ["de", "fr", None, ""])
        out.append((i, rng.choice([text] * 20 + [None, ""]), lang, rng.choice(["big"] * 4 + ["b", "é", "z", None]), "own"))
    out += [(900, "Rare WORDS", "xx", "only", None), (901, None, "yy", "a", None), (902, "!!", "yy", "b", None)]
    return out + out[:30] + [(None, "no key", "en", "b", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_numbers_have_no_gaps(spark, docs, rows):
    got = number_rows(docs, ["lang"], ["doc_id"], "row").collect()
    assert Counter((r.doc_id, r.text, r.lang, r.source) for r in got) == Counter(r[:4] for r in rows)
    for lang in {r.lang for r in got}:
        own = sorted((r.row, -1 if r.doc_id is None else r.doc_id) for r in got if r.lang == lang)
        assert [n for n, _ in own] == list(range(len(own)))
        assert [k for _, k in own] == sorted(k for _, k in own)
    same = spark.range(1).select(F.explode(F.array_repeat(F.lit("same"), 5000)).alias("v"))
    assert {r.n for r in number_rows(same, ["v"], [], "n").collect()} == set(range(5000))
    assert number_rows(docs.limit(0), ["lang"], ["doc_id"], "n").count() == 0


def shards(spark, tree, count=20_000):
    return {r.id: r.shard for r in spark.range(count).select("id", sharding.shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(10)
    before = shards(spark, tree)
    for new in (10, 11):
        tree = sharding.with_new_shard(tree, new, weight=2.0)
        after = shards(spark, tree)
        moved = {k for k in before if before[k] != after[k]}
        assert {after[k] for k in moved} == {new}
        assert abs(len(moved) / len(before) - 2 / tree.weight) < 0.02
        before = after


def test_rows_follow_weights_and_stay_where_weights_do(spark):
    def tree(last):
        left = sharding.Branch("left", (sharding.Branch("a", shard=5), sharding.Branch("b", shard=6, own_weight=2.0)))
        right = sharding.Branch("right", (sharding.Branch("c", shard=7), sharding.Branch("d", shard=8, own_weight=last)))
        return sharding.Branch("all", (left, right))

    small, large = shards(spark, tree(0.0)), shards(spark, tree(4.0))
    for found, weights in ((small, {5: 1, 6: 2, 7: 1}), (large, {5: 1, 6: 2, 7: 1, 8: 4})):
        counts = Counter(found.values())
        assert set(counts) == set(weights)
        assert all(abs(counts[s] / len(found) - w / sum(weights.values())) < 0.02 for s, w in weights.items())
    # Only the right region's weight changed, so no row goes into the left one or moves within it.
    assert all(small[k] == large[k] for k in small if large[k] in (5, 6))
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), sharding.Branch("all", (sharding.Branch("a", shard=0, own_weight=0.0),)))
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), sharding.Branch("all", (sharding.Branch("a", shard=0), sharding.Branch("a", shard=1))))


def test_placed_and_written_shards(spark, docs, rows, scratch_dir):
    tree = sharding.even_tree(6)
    got = sharding.place_rows(docs.withColumn("slot", F.lit("old")), tree).collect()
    assert Counter(r[:5] for r in got) == Counter(rows)
    for shard in range(6):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    sharding.write_shards(docs, tree, f"{scratch_dir}/shards", files=2)
    back = spark.read.parquet(f"{scratch_dir}/shards").collect()
    assert Counter((r.doc_id, r.text, r.shard) for r in back) == Counter((r.doc_id, r.text, r.shard) for r in got)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, arity):
    """The root, and for every leaf the siblings met on the way up."""
    level, above = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[at : at + arity] for at in range(0, len(level), arity)]
        for run in runs:
            for slot, (_, members) in enumerate(run):
                for m in members:
                    above[m].append((slot, "".join(d for i, (d, _) in enumerate(run) if i != slot)))
        level = [(sha(*(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return level[0][0], above


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs_equal_a_plain_tree(docs, rows, arity):
    def digest(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    columns = [F.col(c) for c in ("doc_id", "text", "lang", "source")]
    proved = merkle.prove_rows(docs.withColumn("leaf", merkle.row_digest(columns)).withColumn("path", F.lit(1)), "leaf", "doc_id", "lang", arity)
    got = proved.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("path"))).collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((-1 if row[0] is None else row[0], digest(row[:4])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in sorted(groups[g])], arity) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names], arity)
    want = Counter()
    for top, g in zip(tops, names, strict=True):
        for (_, leaf), steps in zip(sorted(groups[g]), trees[g][1], strict=True):
            want[leaf, trees[g][0], root, tuple(steps + top)] += 1
    assert Counter((r.leaf, r.subroot, r.root, tuple((s.slot, s.siblings) for s in r.path)) for r in got) == want
    assert {r.folded for r in got} == {root}


def test_proofs_of_few_rows_and_of_changed_ones(spark):
    one = spark.createDataFrame([(1, "a", None)], "id long, leaf string, lang string")
    (row,) = merkle.prove_rows(one, "leaf", "id", "lang").collect()
    assert (row.subroot, row.root, row.path) == ("a", "a", [])
    assert merkle.prove_rows(one.limit(0), "leaf", "id", "lang").collect() == []
    many = spark.range(20).select("id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit("x").alias("lang"))
    other = F.sha2(F.lit("changed"), 256)
    found = merkle.prove_rows(many, "leaf", "id", "lang").select((merkle.fold_proof(other, F.col("path")) == F.col("root")).alias("ok"))
    assert not any(r.ok for r in found.collect())


def plain_differences(rows, in_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = []
    for lang in documents:
        kept = sorted((w for w, n in documents[lang].items() if n >= in_documents), key=str.encode)
        own = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return [1 + 1_000_000_000 * (count[w] + 2) // total for w in kept]

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(o, sum((a - b) ** 2 // (a + b) for a, b in zip(p[s], p[o]))) for o in own if o != s]
            terms = [(w, (a - b) ** 2 // (a + b)) for w, a, b in zip(kept, p[s], q) if own[s][w] and a > b]
            for part, found, most in (("pair", pairs, math.inf), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, r) for r, (item, value) in enumerate(ranked, 1) if r <= most]
    return out


@pytest.mark.parametrize("in_documents,top", [(10, 3), (1, 10), (500, 10)])
def test_differences_equal_plain_counting(docs, rows, in_documents, top):
    got = divergence.source_divergence(docs, in_documents=in_documents, top=top).collect()
    assert Counter(map(tuple, got)) == Counter(plain_differences(rows, in_documents, top))


def test_differences_over_many_blocks(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(900)]
    texts = [" ".join(rng.choices(words, range(900, 0, -1), k=2500)) for _ in range(6)]
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), in_documents=2).collect()
    assert Counter(map(tuple, got)) == Counter(plain_differences(rows, 2, 10))
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_taken_in_pieces(monkeypatch):
    monkeypatch.setattr(divergence, "_PIECE", 7)
    text = b"One two3three, four" + b"\xc3\xa9" * 30 + b" five "
    assert [w for piece in divergence._pieces(text) for w in piece] == [b"one", b"two", b"three", b"four" + b"\xc3\xa9" * 30, b"five"]
