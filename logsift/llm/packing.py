"""Packing documents into fixed-length training sequences, with certified bin counts.

Documents are dealt into partitions, and each is packed by best-fit decreasing.  Lower
bounds from dual feasible functions say how few sequences a partition can need.  A
partition that meets its bound is final.  The others exchange their documents, pooled
into half as many partitions, and are packed again; the better packing stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.token_ids import text_encoder
from logsift.sources.storage import run_folder

#: Pieces packed together at first, and exchanges at most (each doubles that number).
PIECES, EXCHANGES = 250_000, 3


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids): every document's token ids, then ``end_id``.

    ``ids`` are unsigned 32-bit integers, little-endian.  Only documents longer than
    ``capacity`` are cut, into full pieces; the first piece takes the rest.  A null
    text counts as empty, and so has one token.  Repeated rows are kept.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, number, starts, lengths, ids = [], [], [], [], []
                for row, found in enumerate(encoder.encode_all(part.column(1))):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    first = (len(found) - 1) % capacity + 1
                    edges = [0, *range(first, len(found) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        owner.append(row)
                        number.append(k)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())), pa.array(number, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"],
                )

    new = T.StructType().add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(pieces, T.StructType([rows.schema[0], *new.fields]))


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items of these lengths need, by dual feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(object)
    sizes = np.arange(capacity + 1)
    best = math.ceil(sum(counts * sizes) / capacity)
    for small in range(1, capacity // 2 + 1):  # drop small items, let large ones fill a bin
        worth = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int((counts * worth).sum()) // capacity))
    for k in range(1, 21):  # round each item to a share of 1/k
        worth = np.where((k + 1) * sizes % capacity == 0, k * sizes, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int((counts * worth).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(bin, offset) of each item by best-fit decreasing, and the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by the room they have
    used = 0
    order = np.argsort(-lengths, kind="stable")
    fit = 0
    last = None
    for item, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if size != last:
            last, fit = size, size
        # A bin just used has less room than before, so it comes first if the size still fits.
        while fit <= capacity and not room[fit]:
            fit += 1
        if fit <= capacity:
            free, into = fit, room[fit].pop()
        else:
            free, into, used = capacity, used, used + 1
        bins[item], offsets[item] = into, capacity - free
        room[free - size].append(into)
        if free - size >= size:
            fit = free - size
        elif free == capacity:
            fit = capacity + 1
    return bins, offsets, used


def _pack_once(pieces: DataFrame, parts: int, capacity: int, number: int) -> DataFrame:
    """Deal rows evenly into ``parts`` and pack each; ``_gap`` is what its bound leaves open."""
    names = [f.name for f in pieces.schema.fields]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        lengths = np.concatenate([b.column(names.index("length")).to_numpy() for b in held])
        bins, offsets, used = best_fit(lengths, capacity)
        part = TaskContext.get().partitionId()
        gap, at = used - least_bins(lengths, capacity), 0
        for b in held:
            own = slice(at, at + b.num_rows)
            at += b.num_rows
            label = (number << 56) + (part << 32)
            new = [pa.array(bins[own] + label), pa.array(offsets[own]), pa.array(np.full(b.num_rows, gap))]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], names=[*names, "sequence_id", "offset", "_gap"])

    new = T.StructType().add("sequence_id", "long").add("offset", "long").add("_gap", "long")
    return pieces.repartition(parts).mapInArrow(pack, T.StructType(pieces.schema.fields + new.fields))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _bins(packed: DataFrame) -> int:
    """Sequences in use: each has one first piece."""
    return packed.where("offset = 0").count()


def pack_pieces(pieces: DataFrame, capacity: int, together: int = PIECES, exchanges: int = EXCHANGES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each gets a place in a sequence of ``capacity``.

    ``length`` (1 to ``capacity``) is a piece's size; sequences have no gap between
    pieces.  Sequence ids are unique but not dense.  Ties go by row order.  All other
    columns are carried along, so leave out wide ones.  ``together`` bounds what a task
    holds.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset", "_gap")
    folder = run_folder(pieces.sparkSession, "packing")
    pieces = _stored(pieces, f"{folder}/pieces")
    parts = max(1, math.ceil(pieces.count() / together))
    packed = _stored(_pack_once(pieces, parts, capacity, 0), f"{folder}/0")
    final = packed.where("_gap = 0")
    rest = packed.where("_gap > 0")
    for number in range(1, exchanges + 1):
        open_parts = rest.select(F.shiftright("sequence_id", 32)).distinct().count()
        if open_parts < 2:
            break
        again = rest.select(*pieces.columns)
        again = _stored(_pack_once(again, (open_parts + 1) // 2, capacity, number), f"{folder}/{number}")
        if _bins(again) >= _bins(rest):
            break
        final, rest = final.unionByName(again.where("_gap = 0")), again.where("_gap > 0")
    return final.unionByName(rest).drop("_gap")


def pack_whole_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pack_pieces`` for pieces that carry their token ids or other wide columns.

    The pieces are stored once under a number.  Only numbers and lengths are packed, and
    every piece then gets its place.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("_number", F.monotonically_increasing_id())
    stored = _stored(pieces, f"{run_folder(pieces.sparkSession, 'packing')}/whole")
    places = pack_pieces(stored.select("_number", "length"), capacity).drop("length")
    return stored.join(places, "_number").drop("_number")
