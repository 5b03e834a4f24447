"""Operators on whole collections, against brute force on small rows made up for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from logsift.llm import language_model, neighbours, packing, simhash
from logsift.llm.components import connected_components
from logsift.llm.elias_fano import EliasFano


def plain_groups(items, linked):
    groups = []
    for item in items:
        near = [g for g in groups if any(linked(item, x) for x in g)]
        groups = [g for g in groups if g not in near] + [[item, *(x for g in near for x in g)]]
    return {item: min(g) for g in groups for item in g}


def test_components(spark):
    random = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in random.integers(0, 300, (170, 2))] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, None)]
    links = {frozenset(e) for e in edges}
    nodes = {x for e in edges if None not in e and e[0] != e[1] for x in e}
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == plain_groups(nodes, lambda x, y: frozenset((x, y)) in links)
    assert len(found) == len(nodes)


def plain_simhash(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in (None, " ", "one", "One two", "a b c d e f g a b c", "é\tü\nö x " * 50):
        assert simhash.simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("paired", [1, 32])
def test_near_fingerprints_are_linked(spark, bits, paired):
    random = np.random.default_rng(4)
    seeds = [int(x) for x in random.integers(0, 1 << 62, 12)]
    numbers = {s ^ sum(1 << int(b) for b in random.choice(62, int(n), replace=False)) for s in seeds for n in random.integers(0, 4, 12)}
    table = spark.createDataFrame([(n,) for n in numbers], "fingerprint long")
    links = simhash.fingerprint_links(table, bits, paired)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = plain_groups(sorted(numbers), lambda a, b: (a ^ b).bit_count() <= bits)
    of_group = {}
    for n in numbers:
        of_group.setdefault(want[n], set()).add(found.get(n, n))
    assert all(len(groups) == 1 for groups in of_group.values())
    assert len(set.union(*of_group.values())) == len(of_group)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text, 1), (2, text.upper(), 1), (2, text.upper(), 1), (9, "something else entirely here", 1), (7, None, 1), (8, "", 1), (None, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    assert {r.doc_id: r.component_id for r in simhash.duplicate_groups(docs).collect()} == {3: 2, 2: 2, None: 2, 9: 9, 7: 7, 8: 7}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("together", [20, 1000])
def test_packing_places_every_piece(spark, together):
    lengths = np.random.default_rng(6).integers(1, 65, 300).tolist()
    pieces = spark.createDataFrame([(i, n, "own") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = packing.pack_pieces(pieces, 64, together).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    least = packing.least_bins(np.array(lengths), 64)
    assert least <= len(sequences)
    assert together < 300 or len(sequences) <= least + 1
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_lower_bound_sees_items_that_cannot_share():
    assert packing.least_bins(np.array([6, 6, 6]), 10) == 3
    assert packing.least_bins(np.array([4, 4, 4, 4, 4]), 10) == 3


def test_pieces_of_long_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, None)], "doc_id long, text string")
    rows = packing.token_pieces(docs, path, 2, 3).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in rows] == [(1, 0, 0, 2), (1, 1, 2, 3), (1, 2, 5, 3), (2, 0, 0, 1)]
    assert np.frombuffer(rows[-1].ids, "<u4").tolist() == [2]


def test_packed_sequences_hold_the_texts_tokens(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: f"text {i} " * n for i, n in enumerate([0, 3, 40, 700, 1500])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sequences, found = {}, {}
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect():
        own = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(own)
        own += np.frombuffer(r.ids, "<u4").tolist()
        found.setdefault(r.doc_id, []).append((r.start, own[r.offset : r.offset + r.length]))
    assert max(map(len, sequences.values())) <= corpus_pipeline.CAPACITY
    for i, text in texts.items():
        ids = [x for _, part in sorted(found[i]) for x in part]
        assert ids == [*library.encode(text, add_special_tokens=False).ids, corpus_pipeline.END_ID]


def test_queries_in_small_leaves_find_enough_neighbours(spark):
    random = np.random.default_rng(5)
    places = random.normal(size=(48, 8))
    places /= np.linalg.norm(places, axis=1, keepdims=True)
    vectors = np.repeat(places, [70] * 40 + [3] * 8, axis=0)  # large groups of copies and a few small ones
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = [*range(0, 2800, 2), *range(2800, 2824, 3)]
    found = neighbours.nearest_neighbours(df, F.col("vec_id").isin(asked), 10).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(asked, 10)


def test_neighbours(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(600, 8)) * random.uniform(0.5, 2, (600, 1))
    vectors[100:200] = vectors[100]  # one large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [math.nan] * 8), (None, [1.0] * 8), (5, vectors[5].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 600, 20))
    right = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        want = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        right += len(set(want) & {i for i, _ in near})
        assert len(near) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert right >= 0.9 * 10 * len(found)
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(("size", "top"), [(0, 1), (1, 1), (1000, 10), (1000, 10**6), (5000, 2**62)])
def test_elias_fano(size, top):
    random = np.random.default_rng(size)
    values = np.sort(random.integers(0, top, size))
    coded = EliasFano.encode(values)
    assert size == 0 or np.array_equal(coded.get(np.arange(size)), values)
    asked = np.concatenate([values, values + 1, random.integers(0, top, 100)])
    index, found = coded.search(asked)
    assert found.tolist() == np.isin(asked, values).tolist()
    assert size == 0 or np.array_equal(values[index[found]], asked[found])


@pytest.mark.parametrize("entries", [1, 5, 1000])
def test_sorted_counts_add_up_in_blocks(monkeypatch, entries):
    monkeypatch.setattr(language_model, "ENTRIES", entries)
    rows = sorted(map(tuple, np.random.default_rng(5).integers(0, 4, (60, 2)).tolist()))
    batches = [pa.RecordBatch.from_pydict({"key": [r[0] for r in part], "next": [r[1] for r in part], "n": [2] * len(part)})
               for part in (rows[:7], rows[7:7], rows[7:50], rows[50:])]
    blocks = list(language_model._merged(iter(batches)))
    found = [row for block in blocks for row in zip(*(column.tolist() for column in block), strict=True)]
    assert found == [(*row, 2 * n) for row, n in sorted(Counter(rows).items())]
    assert sum(len(set(block[0].tolist())) for block in blocks) == len({key for key, _ in rows})


@pytest.mark.parametrize("entries", [1, 5, 1000])
def test_counts_sorted_by_key_alone_add_up(monkeypatch, entries):
    monkeypatch.setattr(language_model, "ENTRIES", entries)
    rows = np.random.default_rng(6).integers(0, [4, 1 << 31, 3], (60, 3)) % [4, 5, 3] + [0, 0, 1]
    rows = rows[np.argsort(rows[:, 0], kind="stable")].tolist()
    batches = [pa.RecordBatch.from_arrays(list(map(pa.array, zip(*part, strict=True))), names=["key", "next", "n"]) for part in (rows[:9], rows[9:])]
    found = [row for block in language_model._merged(iter(batches)) for row in zip(*(column.tolist() for column in block), strict=True)]
    want = Counter()
    for key, following, n in rows:
        want[key, following] += n
    assert found == [(*row, n) for row, n in sorted(want.items())]


@pytest.mark.parametrize("words", [4, (1 << 21) - 1, 1 << 21])
def test_triples_of_few_and_many_distinct_words(words):
    random = np.random.default_rng(7)
    texts = [[*random.choice([0, 1, words - 2], int(n)).tolist(), words - 1] for n in random.integers(0, 9, 40)]
    tokens = language_model.Tokens(np.arange(words), np.concatenate(texts), np.array([len(t) for t in texts]))
    want = Counter(triple for t in texts for triple in zip([words - 1, *t], t, [*(w + 1 for w in t[1:]), 0], strict=False))
    found = zip(*(column.tolist() for column in language_model._triples(tokens)), strict=True)
    assert list(found) == [(*triple, n) for triple, n in sorted(want.items())]


@pytest.mark.parametrize("task_tokens", [200, 1_000_000])
def test_text_scores(spark, monkeypatch, task_tokens):
    monkeypatch.setattr(language_model, "TASK_TOKENS", task_tokens)
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(list("abcdefgh"), int(n))) for n in random.integers(0, 30, 60)]
    tokens = [[*t.split(), "\n"] for t in texts]
    words, pairs = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip(["\n", *t], t, strict=False))
    triples = Counter(p for t in tokens for p in zip(["\n", *t], t, t[1:], strict=False))
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, score string")
    model = language_model.train_ngrams(docs)
    assert (model.tokens, model.distinct) == (sum(words.values()), len(words))
    tried = docs.union(spark.createDataFrame([(None, ""), ("a ZZ B", "")], "text string, score string"))
    weight, total = language_model.WEIGHT, model.tokens + model.distinct + 1
    rows = language_model.score_texts(tried, model).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        own = [*(r.text or "").lower().split(), "\n"]
        share = [(words[w] + 1) / total for w in own]
        after = [(pairs[p] + weight * s) / (words[p[0]] + weight) for p, s in zip(zip(["\n", *own], own, strict=False), share, strict=True)]
        for i in range(1, len(own)):
            context = (["\n", *own][i - 1], own[i - 1])
            after[i] = (triples[*context, own[i]] + weight * after[i]) / (pairs[context] + weight)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in words for w in own))
        assert r.base_score == pytest.approx(sum(map(math.log10, share)))
        assert r.score == pytest.approx(sum(map(math.log10, after)), abs=0.001 * len(own))


def test_text_scores_without_training_rows(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    (row,) = language_model.score_texts(docs, language_model.train_ngrams(docs.limit(0))).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
