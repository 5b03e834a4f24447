"""How much the sources of a language differ in the words they use.

Words are counted per (language, source) in one pass over the texts.  A source gives each
word of the language's vocabulary a smoothed share, and two shares p and q are apart by
(p - q)² / (p + q).

Two sources are compared without going through their words one by one.  For every count
that occurs in a source, a bitmap holds the words with that count.  The bitmaps of two
sources, combined by AND, give by their set bits how many words have count i in one and
count j in the other; the distance of that cell is then taken so many times.  Words that a
source lacks are the complement of its bitmaps.  Bitmaps are cut into blocks of words of
about equal frequency, which keeps the different counts in a block few, and blocks are
compared in parallel.

All numbers are whole, so results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import number_rows, stored

#: Documents of a language that a word must be in, and words that are reported per source.
IN_DOCUMENTS, TOP = 10, 10
#: What shares are counted in: a share of 1 is this many parts.
PARTS = 1_000_000_000
#: 64-bit numbers in a block's bitmap.
_NUMBERS = 4
#: Different words counted before a task hands them on, and bytes of a text taken at a time.
_COUNTED, _PIECE = 1_000_000, 1 << 22

#: Bytes of words stay, A to Z in lower case; every other ASCII byte becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some millions of bytes at a time."""
    text, at = text.translate(_LETTERS), 0
    while len(text) - at > _PIECE and (cut := text.find(b" ", at + _PIECE)) >= 0:
        yield text[at:cut].split()
        at = cut
    yield text[at:].split()


def count_words(docs: DataFrame, group: str, source: str, text: str) -> DataFrame:
    """(lang, source, word, count, documents), with several rows for a word that many tasks met."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("word", pa.string()), ("count", pa.int64()), ("documents", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in seen.items():
                words, numbers = list(counts), list(counts.values())
                for at in range(0, len(words), 100_000):
                    some = words[at : at + 100_000]
                    columns = [[lang] * len(some), [source] * len(some), pa.array(some, pa.binary()).cast(pa.string())]
                    yield pa.record_batch([*columns, numbers[at : at + 100_000], [documents[w] for w in some]], schema=schema)
            seen.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts, documents = seen.setdefault((lang, source), (Counter(), Counter()))
                own: set[bytes] = set()
                for words in _pieces(text):
                    counts.update(words)
                    own.update(words)
                documents.update(own)
            if sum(len(counts) for counts, _ in seen.values()) > _COUNTED:
                yield from counted()
        yield from counted()

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (group, source)), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return rows.toDF("lang", "source", "text").mapInArrow(count, "lang string, source string, word string, count long, documents long")


def _share(count: Column | str, total: Column | str, words: Column | str) -> Column:
    """A word's smoothed share in parts, from 1."""
    count, total, words = (F.col(c) if isinstance(c, str) else c for c in (count, total, words))
    counted = (F.lit(PARTS) * (count + 2).cast("decimal(20,0)")).cast("decimal(38,0)")
    whole = (total + 2 * words).cast("decimal(38,0)")
    return (F.lit(1) + F.call_function("div", counted, whole)).cast("long")


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def count_bitmaps(words: DataFrame) -> DataFrame:
    """(lang, block, source, count, bits): for each count of a source, which words have it.

    ``words`` has lang, source, number (the word's in its language, from 0) and count.
    """
    number = F.col("number") % (64 * _NUMBERS)
    at, bit = F.floor(number / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (number % 64).cast("int"))
    bits = [F.bit_or(F.when(at == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(_NUMBERS)]
    block = F.floor(F.col("number") / (64 * _NUMBERS)).alias("block")
    return words.groupBy("lang", block, "source", "count").agg(F.array(*bits).alias("bits"))


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources over the words of one block.

    ``rows`` has source, share, bits and words, the number of words in the block.  Each
    source's row without bits has the share of the words that it lacks.
    """
    rows = rows.sort_values("source", kind="stable")
    names, first = np.unique(rows["source"].to_numpy(str), return_index=True)
    edges = np.append(first, len(rows))
    shares, bits = rows["share"].to_numpy(np.int64), np.stack(rows["bits"].to_numpy()).astype(np.int64).view(np.uint64)
    here = np.packbits(np.arange(64 * _NUMBERS) < rows["words"].iloc[0], bitorder="little").view(np.uint64)
    absent = ~np.bitwise_or.reduceat(bits, first) & here
    none = np.flatnonzero(~bits.any(axis=1))
    bits[none] = absent  # one such row for each source, in the same order
    found: list[tuple[str, str, int]] = []
    for i, name in enumerate(names[:-1]):
        own, others = slice(edges[i], edges[i + 1]), slice(edges[i + 1], None)
        cells = sum(np.bitwise_count(bits[own, None, n] & bits[None, others, n]).astype(np.int64) for n in range(_NUMBERS))
        a, b = np.nonzero(cells)
        p, q = shares[own][a], shares[others][b]
        apart = np.zeros(len(rows) - edges[i + 1], np.int64)
        np.add.at(apart, b, cells[a, b] * ((p - q) ** 2 // (p + q)))
        sums = np.add.reduceat(apart, edges[i + 1 : -1] - edges[i + 1])
        found += [(name, other, int(value)) for other, value in zip(names[i + 1 :], sums, strict=True)]
    return pd.DataFrame(found, columns=["source", "item", "value"])


def source_divergence(
    docs: DataFrame, group: str = "lang", source: str = "source", text: str = "text", in_documents: int = IN_DOCUMENTS, top: int = TOP
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of a language apart.

    Part ``pair`` ranks the other sources of the language by distance, the farthest first.
    Part ``term`` ranks the ``top`` words that a source uses more than its language does.
    Ties go to the smaller item by UTF-8 bytes.

    Words are runs of letters A to Z and characters beyond ASCII.  Those in fewer than
    ``in_documents`` of a language's documents don't count.  Repeated rows count each time.
    Nulls count as empty: such languages and sources are named ``''``.  A source without
    words is compared too.  No rows give no rows.
    """
    named = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    sources = stored(named.distinct(), "sources")
    counted = count_words(docs, group, source, text).groupBy("lang", "source", "word").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    counted = stored(counted, "word-counts")
    kept = counted.groupBy("lang", "word").agg(F.sum("count").alias("all"), F.sum("documents").alias("documents")).where(F.col("documents") >= in_documents)
    # Frequent words first, so that the words of a block have few different counts.
    vocabulary = number_rows(kept.select("lang", "word", "all"), ["lang"], [-F.col("all"), "word"], "number")
    words = stored(counted.drop("documents").join(vocabulary, ["lang", "word"]), "kept-words")

    langs = stored(vocabulary.groupBy("lang").agg(F.count("*").alias("words"), F.sum("all").alias("in_lang")), "languages")
    totals = words.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    totals = stored(sources.join(langs, "lang").join(totals, ["lang", "source"], "left").na.fill(0, ["total"]), "sources")

    # Every source also has a row for the words it lacks, in every block of its language.
    size = 64 * _NUMBERS
    blocks = langs.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("words") - 1) / size))).alias("block"))
    lacking = blocks.join(sources, "lang").select("lang", "block", "source", F.lit(0).cast("long").alias("count"), F.array_repeat(F.lit(0).cast("long"), _NUMBERS).alias("bits"))
    bitmaps = count_bitmaps(words).unionByName(lacking).join(totals, ["lang", "source"])
    bitmaps = bitmaps.select(
        "lang", "block", "source", _share("count", "total", "words").alias("share"), "bits", F.least(F.lit(size), F.col("words") - size * F.col("block")).alias("words")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return compare_block(rows).assign(lang=key[0])[["lang", "source", "item", "value"]]

    half = bitmaps.groupBy("lang", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    half = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = half.select("lang", F.explode(F.array(F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value"))).alias("pair"))
    every = sources.join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = every.join(both.select("lang", "pair.*"), ["lang", "source", "item"], "left").na.fill(0, ["value"])

    p, q = _share("count", "total", "words"), _share("all", "in_lang", "words")
    terms = words.join(totals, ["lang", "source"]).select("lang", "source", F.col("word").alias("item"), p.alias("p"), q.alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", _apart(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns)
    return pairs.unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(*columns))
