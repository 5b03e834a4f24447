"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (one to three letters, word ends
included), weighted by TF-IDF and scaled to length 1.  Each language's sample is
clustered into a few centroids, since one average blurs different kinds of text.  A
text gets the language of the centroid with the largest cosine.

Every text shares some letters with every language of its script, and long texts come
closer to a centroid than short ones.  So each centroid learns, for each length of text,
how close its own training texts come; a text clearly further away is rejected.

Document frequencies come from all training rows.  Only the clustering works on a
sample, of about ``SAMPLE`` texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of the hashed vectors.
BINS = 1 << 15
#: Training texts per language that are clustered, and centroids per language.
SAMPLE, CENTROIDS = 500, 4
#: A text is rejected under ``MARGIN`` times the cosine that all but a share of ``OUTLIERS``
#: of the centroid's own texts reach; the margin leaves room for texts on other subjects.
OUTLIERS, MARGIN = 0.01, 0.8
#: Lengths of text are told apart by powers of two, up to this one.
LENGTHS = 32
#: Texts taken at a time.
_BLOCK = 256


class LanguageModel(NamedTuple):
    """``centroids`` has a row of length 1 per entry of ``languages``, ``cuts`` its least cosine by length."""

    languages: list[str]
    centroids: np.ndarray
    cuts: np.ndarray
    idf: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def letters_of(text: str | None) -> np.ndarray | None:
    """The code points of a text's letters, with one space around each word; None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.concatenate(([32], _letters()[points], [32])).astype(np.uint32)
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]  # single spaces
    return points if len(points) > 2 else None


def ngram_counts(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins that n-grams of these letters fall into, and how many fall into each."""
    found, grams = [], np.zeros(len(points), np.uint32)
    for n in range(1, 4):
        grams = grams[: max(0, len(points) - n + 1)] * np.uint32(0x01000193) + points[n - 1 :] + np.uint32(n)
        found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(17))
    total = np.bincount(np.concatenate(found), minlength=BINS)
    bins = np.flatnonzero(total)
    return bins, total[bins]


def text_vector(points: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins of a text's vector that are not zero, and their values."""
    bins, counts = ngram_counts(points)
    weights = np.log1p(counts) * idf[bins]
    return bins, (weights / np.linalg.norm(weights)).astype(np.float32)


def _texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[str | None]:
    for batch in batches:
        for value in batch.column(column):
            yield value.as_py()


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each bin; the number of texts stands at bin -1."""
    seen, texts = np.zeros(BINS, np.int64), 0
    for text in _texts(batches, "text"):
        if (points := letters_of(text)) is not None:
            seen[ngram_counts(points)[0]] += 1
            texts += 1
    yield pa.RecordBatch.from_pydict({"bin": np.arange(-1, BINS), "texts": np.append(texts, seen)})


def _cluster(vectors: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors))):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.stack(chosen).T, axis=1))])
    centroids = np.stack(chosen[1:])
    for _ in range(passes):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _learn(texts: list[np.ndarray], idf: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of one language's texts, and the least cosine to each by length of text."""
    vectors = [text_vector(points, idf) for points in texts]
    used = np.unique(np.concatenate([bins for bins, _ in vectors]))
    dense = np.zeros((len(texts), len(used)), np.float32)
    for row, (bins, values) in zip(dense, vectors, strict=True):
        row[np.searchsorted(used, bins)] = values
    found = _cluster(dense, k)
    owner = np.argmax(dense @ found.T, axis=1)
    found = found[np.unique(owner)]
    owner = np.unique(owner, return_inverse=True)[1]
    centroids, cuts = np.zeros((len(found), BINS), np.float32), np.zeros((len(found), LENGTHS), np.float32)
    centroids[:, used] = found
    for c, centroid in enumerate(centroids):
        own = [texts[i] for i in np.flatnonzero(owner == c)]
        for length in range(1, LENGTHS):
            starts = [text_vector(points[: 1 << length], idf) for points in own if len(points) >= 1 << length]
            cosines = [float(centroid[bins] @ values) for bins, values in starts]
            # Texts longer than all known ones are judged like the longest.
            cuts[c, length] = MARGIN * np.quantile(cosines, OUTLIERS) if cosines else cuts[c, length - 1]
    return centroids, cuts


def fit_languages(
    docs: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS, seed: int = 7
) -> LanguageModel:
    """Learn from the rows whose language is known and whose text has a letter.

    ``sample`` bounds the expected number of texts per language that are clustered.
    Without usable rows the model knows no language.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    counted = known.select("text").mapInArrow(_frequencies, "bin long, texts long").groupBy("bin").agg(F.sum("texts"))
    seen = np.zeros(BINS + 1)
    for i, n in counted.collect():
        seen[i + 1] = n
    idf = np.log((1 + seen[0]) / (1 + seen[1:])) + 1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [points for points in map(letters_of, rows["text"]) if points is not None]
        found, cuts = _learn(texts, idf, centroids) if texts else ([], [])
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tolist() for c in found], "cuts": [c.tolist() for c in cuts]})

    chosen = known.sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed)
    rows = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, cuts array<float>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    found, cuts = (np.array([r[name] for r in rows], np.float32) for name in ("centroid", "cuts"))
    return LanguageModel([r["lang"] for r in rows], found.reshape(-1, BINS), cuts.reshape(-1, LENGTHS), idf)


def nearest_languages(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language and cosine of each text, and whether it is rejected.

    ``und``, 0 and rejected where the text has no letter or the model no language.
    """
    best, scores, rejected = ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    by_bin = np.ascontiguousarray(model.centroids.T)
    for i, text in enumerate(texts if model.languages else []):
        if (points := letters_of(text.as_py())) is not None:
            bins, values = text_vector(points, model.idf)
            cosines = values @ by_bin[bins]
            nearest = int(cosines.argmax())
            best[i], scores[i] = model.languages[nearest], np.clip(cosines[nearest], 0, 1)
            rejected[i] = scores[i] < model.cuts[nearest, min(len(points).bit_length(), LENGTHS) - 1]
    return best, scores, rejected


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A null text, one without letters, and any text under a model without languages gets
    ``und`` with score 0 and is rejected.  Texts clearly further from the nearest centroid
    than its training texts of that length keep its language but are rejected.  Ties go to
    the first language by name.  Whole texts are read, of any length.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    kept = docs.select(*names)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                best, scores, rejected = nearest_languages(part.column(names.index(text)), model)
                new = [pa.array(best, pa.string()), pa.array(scores), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*names, "lang_pred", "score", "rejected"])

    new_fields = T.StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return kept.mapInArrow(predict, T.StructType(kept.schema.fields + new_fields.fields))


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``identify_languages`` would not reject, as they are."""
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                _, _, rejected = nearest_languages(part.column(at), model)
                yield part.filter(pa.array(~rejected))

    return docs.mapInArrow(keep, docs.schema)
