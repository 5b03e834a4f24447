"""Token ids in compressed files: static range asymmetric numeral coding.

A dataset is a folder of Parquet files, whose rows are *sections*: runs of whole
documents in ascending key order.  Parquet is only the container, which gives atomic
commits on any store.  A section's ``data`` is laid out as follows (little-endian):

- ``symbols``, ``blocks``: two 32-bit counts;
- the frequency table all blocks share: per symbol its id and its frequency out of
  2**20, 32 bits each;
- per block a checkpoint, where a reader can start: number of ids, lanes, words and
  the CRC-32 of the ids, 32 bits each;
- per block the final states of its lanes (64 bits each), then its words (32 bits each).

The ids of a block are dealt to its lanes in turn, so that one numpy operation takes a
step in all lanes.  Blocks do not depend on each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.token_ids import text_encoder

#: Frequencies add up to 2**PRECISION; states stay at or above LEAST between steps.
PRECISION, LEAST = 20, np.uint64(1 << 31)
#: Ids in a block, lanes of a block at most, and ids after which a section ends.
BLOCK, LANES, SECTION = 1 << 18, 1024, 1 << 20
_WORD, _SHIFT, _MASK = np.uint64(32), np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, each at least 1, adding up to 2**PRECISION."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << PRECISION:
        raise ValueError(f"more than {1 << PRECISION} distinct ids in a section")
    scaled = np.maximum(1, counts * (1 << PRECISION) // max(1, counts.sum()))
    spare = (1 << PRECISION) - int(scaled.sum())
    for i in np.argsort(-scaled, kind="stable"):  # the most frequent ids take up what rounding left
        step = max(spare, 1 - int(scaled[i]))
        scaled[i] += step
        spare -= step
        if spare == 0:
            break
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def _numbers(symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The place of each id among the ascending ``symbols``; a table gives it, unless ids are too large for one."""
    if not len(ids) or symbols[-1] >= 4 * SECTION:
        return np.searchsorted(symbols, ids)
    table = np.zeros(int(symbols[-1]) + 1, np.int64)
    table[symbols] = np.arange(len(symbols))
    return table[ids]


def _encode_block(codes: np.ndarray, frequencies: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final states and words of a block of symbol numbers."""
    lanes = max(1, min(LANES, len(codes) // 64))
    steps = -(-len(codes) // lanes)
    padded = np.full(steps * lanes, np.argmax(frequencies))
    padded[: len(codes)] = codes
    dealt = padded.reshape(steps, lanes)
    states = np.full(lanes, LEAST)
    words, given = np.zeros((steps, lanes), np.uint32), np.zeros((steps, lanes), bool)
    limit = LEAST >> _SHIFT << _WORD
    for step in range(steps - 1, -1, -1):  # backwards, so that a reader goes forwards
        frequency = frequencies[dealt[step]]
        full = states >= limit * frequency
        words[step], given[step] = states & np.uint64(0xFFFFFFFF), full
        states = np.where(full, states >> _WORD, states)
        whole = states // frequency
        states = (whole << _SHIFT) + (states - whole * frequency) + starts[dealt[step]]
    return states, words[given]


def _decode_block(count: int, states: np.ndarray, words: np.ndarray, slots: np.ndarray, frequencies: np.ndarray, starts: np.ndarray) -> np.ndarray:
    steps, at = -(-count // len(states)), 0
    out = np.empty((steps, len(states)), np.int64)
    for step in range(steps):
        low = states & _MASK
        codes = out[step] = slots[low]
        states = frequencies[codes] * (states >> _SHIFT) + low - starts[codes]
        short = np.flatnonzero(states < LEAST)
        if at + len(short) > len(words):
            raise ValueError("a block of token ids ends early and cannot match its checksum")
        states[short] = (states[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
    return out.reshape(-1)[:count]


def encode_section(ids: np.ndarray) -> bytes:
    """The section's bytes for any unsigned 32-bit ids, also for none."""
    symbols, frequencies = frequency_table(ids) if len(ids) else (np.zeros(0, np.uint32),) * 2
    wide = frequencies.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    heads, bodies, numbers = [], [], _numbers(symbols, ids)
    for at in range(0, len(ids), BLOCK):
        block = ids[at : at + BLOCK].astype("<u4")
        states, words = _encode_block(numbers[at : at + BLOCK], wide, starts)
        heads += [len(block), len(states), len(words), zlib.crc32(block.tobytes())]
        bodies += [states.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
    head = np.array([len(symbols), len(heads) // 4], "<u4")
    return b"".join([head.tobytes(), np.stack([symbols, frequencies]).astype("<u4").tobytes(), np.array(heads, "<u4").tobytes(), *bodies])


def decode_section(data: bytes) -> np.ndarray:
    """The ids of a section; raises ValueError where a block does not match its checksum."""
    n, blocks = np.frombuffer(data, "<u4", 2)
    symbols, frequencies = np.frombuffer(data, "<u4", 2 * n, 8).reshape(2, n)
    heads = np.frombuffer(data, "<u4", 4 * blocks, 8 + 8 * n).reshape(-1, 4)
    slots, wide = np.repeat(np.arange(n, dtype=np.int32), frequencies), frequencies.astype(np.uint64)
    starts, at, out = np.cumsum(wide) - wide, 8 + 8 * int(n) + 16 * int(blocks), [np.zeros(0, np.uint32)]
    for count, lanes, words, checksum in heads.tolist():
        states = np.frombuffer(data, "<u8", lanes, at).astype(np.uint64)
        stream = np.frombuffer(data, "<u4", words, at + 8 * lanes).astype(np.uint64)
        block = symbols[_decode_block(count, states, stream, slots, wide, starts)]
        if zlib.crc32(block.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids does not match its checksum")
        out.append(block)
        at += 8 * lanes + 4 * words
    return np.concatenate(out)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write every text's token ids and ``end_id`` under the new folder ``path``, in ascending key order.

    Null keys come first; rows with equal keys stand together in any order.  A null
    text counts as empty, and so has one token.
    """
    # The random number only divides rows of one key among tasks.
    dealt = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.rand(11).alias("deal"))
    rows = dealt.repartitionByRange("key", "deal").sortWithinPartitions("key").select("key", "text")

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, number = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def section() -> pa.RecordBatch:
            columns = {"keys": [pa.concat_arrays(keys)], "lengths": [[len(i) for i in held]]}
            return pa.RecordBatch.from_arrays(
                [pa.array([file], pa.int32()), pa.array([number], pa.int32()), pa.array([size]),
                 pa.ListArray.from_arrays([0, len(held)], columns["keys"][0]), pa.array(columns["lengths"], pa.list_(pa.int64())),
                 pa.array([encode_section(np.concatenate(held))], pa.binary())],
                names=["file", "section", "n_tokens", "keys", "lengths", "data"],
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                first = 0
                for row, ids in enumerate(encoder.encode_all(part.column(1))):
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= SECTION:
                        keys.append(part.column(0).slice(first, row + 1 - first))
                        yield section()
                        keys, held, size, number, first = [], [], 0, number + 1, row + 1
                if first < part.num_rows:
                    keys.append(part.column(0).slice(first))
        if held:
            yield section()

    kind = T.StructType().add("file", "integer").add("section", "integer").add("n_tokens", "long")
    kind = kind.add("keys", T.ArrayType(rows.schema["key"].dataType)).add("lengths", T.ArrayType(T.LongType())).add("data", "binary")
    rows.mapInArrow(sections, kind).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document written to ``path``.

    ``start`` is the number of ids before the document's first one; ``ids`` are
    unsigned 32-bit integers, little-endian.
    """
    sections = spark.read.parquet(path)
    files = sections.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select("file", (F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")).alias("before"))
    within = Window.partitionBy("file").orderBy("section")
    index = sections.select("file", "section", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("inside"))
    index = index.join(files, "file").select("file", "section", (F.col("before") + F.col("inside")).alias("start"))
    rows = sections.join(index, ["file", "section"]).select("start", "keys", "lengths", "data")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode_section(batch.column(3)[row].as_py()).astype("<u4")
                keys, lengths = batch.column(1)[row].values, np.array(batch.column(2)[row].as_py(), np.int64)
                starts = np.cumsum(lengths) - lengths
                for at in range(0, len(lengths), 512):
                    some = range(at, min(at + 512, len(lengths)))
                    data = [ids[starts[i] : starts[i] + lengths[i]].tobytes() for i in some]
                    first = pa.array(starts[at : at + 512] + batch.column(0)[row].as_py())
                    yield pa.RecordBatch.from_arrays([keys.slice(at, 512), first, pa.array(data, pa.binary())], names=[key, "start", "ids"])

    kind = T.StructType().add(key, sections.schema["keys"].dataType.elementType).add("start", "long").add("ids", "binary")
    return rows.mapInArrow(documents, kind)
