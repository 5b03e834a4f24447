"""Three-word language model in a memory-mapped trie, for scoring texts.

The probability of a word after two others is its count there, smoothed by its probability
after the second one alone, which is smoothed by the word's own share:

- after one word: (pairs + WEIGHT * share) / (count of the first word + WEIGHT);
- after two: (triples + WEIGHT * probability after one) / (count of the pair + WEIGHT).

Each sum over all words, with one more for unknown words, is 1.  A context that never
occurred leaves the word to the next shorter one.

The trie has three levels, cut into files of bounded size in key order:

- words, as sorted 63-bit hashes in Elias-Fano code, with their counts.  A word's place
  among all is its number;
- second words: per first word a monotone pointer to its run of next words.  A run's
  numbers continue from the last one before it, so that a file's level is one sorted
  sequence in Elias-Fano code.  Each entry has its probability as a 16-bit step, from
  which the pair's count follows;
- third words, in the same way: a pointer and a run per pair, in the file of the pair.

A word is looked up by following its context's pointers and searching the run for the
number relative to its start.  Files live in shared storage and are mapped, not loaded:
tasks touch the pages that their words need, and the model may outgrow any machine's
memory.  No file holds a whole level, and nothing of the model passes through the driver
but the list of files.  One task holds the distinct words that follow a pair, not their
repeats.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from logsift.llm.elias_fano import EliasFano
from logsift.sources.storage import run_folder

#: Weight of the shorter context's probability against the counts of the longer one.
WEIGHT = 5.0
#: Steps of log10 in a stored probability, entries in a file, and words taken at a time.
STEP, ENTRIES, WORDS = 1 / 2048, 2_000_000, 1_000_000
#: Tokens counted in one task, up to so many tasks.  About SAMPLE tokens show where to part
#: the pairs evenly; they have no influence on the model.
TASK_TOKENS, TASKS, SAMPLE = 3_000_000, 50_000, 10_000_000
#: Ends every text, and stands before its first word; no word holds white space.
END = xxh64_intdigest(b"\n") >> 1


class Level(NamedTuple):
    """Files in key order: the smallest key in each, the entries before it, and its address."""

    first: np.ndarray
    before: np.ndarray
    files: list[str]


class NgramModel(NamedTuple):
    """``tokens`` and ``distinct`` count the training tokens, ends of texts included."""

    words: Level
    successors: Level
    tokens: int
    distinct: int


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file, each at a multiple of 8 bytes; returns its address."""
    head, body, at = {}, [], 0
    for name, array in arrays.items():
        data = array.tobytes()
        head[name] = [array.dtype.str, len(array), at]
        body += [data, b"\0" * (-len(data) % 8)]
        at += len(data) + -len(data) % 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    address = f"{folder}/{uuid.uuid4().hex}"
    system, path = FileSystem.from_uri(address)
    system.create_dir(path.rpartition("/")[0])
    with system.open_output_stream(path) as out:
        out.write(b"".join([len(text).to_bytes(8, "little"), text, *body]))
    return address


@lru_cache(maxsize=512)
def _mapped(address: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped; from a remote store by way of an unnamed local copy."""
    system, path = FileSystem.from_uri(address)
    if isinstance(system, LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    data = data.view(np.ndarray)  # still mapped, but quicker to slice and index
    start = 8 + int.from_bytes(data[:8].tobytes(), "little")
    return {
        name: data[start + at : start + at + size * np.dtype(kind).itemsize].view(kind)
        for name, (kind, size, at) in json.loads(data[8:start].tobytes()).items()
    }


def _part(arrays: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano({k.partition(".")[2]: v for k, v in arrays.items() if k.startswith(f"{name}.")})


def _named(name: str, numbers: EliasFano) -> dict[str, np.ndarray]:
    return {f"{name}.{k}": v for k, v in numbers.arrays.items()}


class Tokens(NamedTuple):
    """Tokens of some texts: their sorted distinct hashes, each token's place among them, and the tokens per text."""

    distinct: np.ndarray
    place: np.ndarray
    sizes: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    """All words of the texts, and an end after each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed))
    sizes = pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    coded = words.flatten().dictionary_encode()
    found = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found)) >> np.uint64(1)
    distinct, place = np.unique(np.append(hashes, np.uint64(END)), return_inverse=True)
    out = np.full(sizes.sum(), place[-1])
    inside = np.ones(len(out), bool)
    inside[np.cumsum(sizes) - 1] = False
    out[inside] = place[coded.indices.to_numpy()]
    return Tokens(distinct, out, sizes)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Rows in blocks of about WORDS words, with their tokens."""
    for batch in batches:
        start, size = 0, 0
        for row, length in enumerate(np.asarray(pc.binary_length(batch.column(column)).fill_null(0))):
            size += int(length) // 6
            if size >= WORDS or row == batch.num_rows - 1:
                part = batch.slice(start, row + 1 - start)
                yield part, _tokens(part.column(column))
                start, size = row + 1, 0


def _lookup(level: Level, keys: np.ndarray, ask: Callable[..., np.ndarray], missing: int, *more: np.ndarray) -> np.ndarray:
    """Answers for sorted keys, file by file; ``missing`` where no file can have the key.

    ``ask`` gets a file's arrays, the entries before it, and its part of the keys and of ``more``.
    """
    out = np.full(len(keys), missing, np.int64)
    files = np.searchsorted(level.first, keys, "right") - 1
    edges = np.flatnonzero(np.diff(files, prepend=-2, append=len(level.files)))
    for a, b in zip(edges, edges[1:], strict=False):
        if files[a] >= 0:
            out[a:b] = ask(_mapped(level.files[files[a]]), int(level.before[files[a]]), *(x[a:b] for x in (keys, *more)))
    return out


def _word_numbers(level: Level, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, count) of words by sorted hash; -1 and 0 for unknown ones."""

    def number(arrays: dict, before: int, keys: np.ndarray) -> np.ndarray:
        at, found = _part(arrays, "hash").search(keys)
        return np.where(found, before + at, -1)

    numbers = _lookup(level, hashes, number, -1)

    def count(arrays: dict, before: int, keys: np.ndarray) -> np.ndarray:
        return arrays["count"][keys.astype(np.int64) - before]

    counts, known = np.zeros(len(hashes), np.int64), numbers >= 0
    counts[known] = _lookup(Level(level.before, level.before, level.files), numbers[known], count, 0)
    return numbers, counts


def _pairs(tokens: Tokens, level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its word's number, the number of the one before, and its word's count with theirs."""
    place, before = tokens.place, np.roll(tokens.place, 1)  # an end stands before each text, and last
    numbers, counts = _word_numbers(level, tokens.distinct)
    return numbers[place], numbers[before], np.stack([counts[place], counts[before]])


def _triples(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct triples of neighbouring tokens in order, as places, and how often each occurs.

    The third place is one more than the token's, and 0 after an end, which nothing follows.
    """
    bits, place = np.uint64(len(tokens.distinct).bit_length()), tokens.place.astype(np.uint64)
    following = np.roll(place, -1) + np.uint64(1)
    following[np.cumsum(tokens.sizes) - 1] = 0
    pairs, seen = np.roll(place, 1) << bits | place, None
    if bits > 21:  # three places do not fit into 64 bits, but the number of a pair and a place do
        seen, pairs = np.unique(pairs, return_inverse=True)
    rows = np.sort(pairs.astype(np.uint64) << bits | following)
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    counts, rows, mask = np.diff(starts, append=len(rows)), rows[starts], (np.uint64(1) << bits) - np.uint64(1)
    pairs = rows >> bits if seen is None else seen[rows >> bits]
    return pairs >> bits, pairs & mask, rows & mask, counts


def _successors(name: str, pointers: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of sorted words, each from its pointer to the next one; runs may be empty."""
    sizes = np.diff(pointers)
    sizes, ends = sizes[sizes > 0], pointers[1:][sizes > 0] - 1
    base = np.cumsum(np.append(0, words[ends] + 1))[:-1]
    rising = words + 1 + np.repeat(base, sizes)
    return _named(f"{name}-pointer", EliasFano.encode(pointers)) | _named(f"{name}-word", EliasFano.encode(rising))


def _find(arrays: dict[str, np.ndarray], name: str, run: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, found) of words in their runs, which ascend."""
    pointers, following = _part(arrays, f"{name}-pointer"), _part(arrays, f"{name}-word")
    if not len(following):
        return np.zeros(len(run), np.int64), np.zeros(len(run), bool)
    inside = run < len(pointers) - 1
    first = np.flatnonzero(np.diff(run, prepend=-1))
    own, each = np.where(inside, run, 0)[first], np.diff(first, append=len(run))
    start, stop = pointers.get(own).astype(np.int64), pointers.get(own + 1).astype(np.int64)
    base = np.where(start > 0, following.get(np.maximum(start - 1, 0)), 0).astype(np.int64)
    start, stop, base = (np.repeat(x, each) for x in (start, stop, base))
    at, found = following.search(base + words + 1)
    found &= inside & (at >= start) & (at < stop)
    return np.where(found, at, 0), found


def _steps(chance: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(chance) / STEP), 65535).astype(np.uint16)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted (key, next, n) rows in blocks of about ENTRIES, equal ones added up and no key in two blocks.

    The batches need only be sorted by key.
    """
    parts, size = [], 0

    def merge() -> list[np.ndarray]:
        keys, following, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        parts.clear()  # copied, and not to be held while the rows are sorted
        own = keys[np.append(True, keys[1:] != keys[:-1])]
        rows = np.cumsum(np.append(False, keys[1:] != keys[:-1])) << 32 | following
        ordered, totals = np.unique(rows, return_counts=True)
        more = np.flatnonzero(counts > 1)  # most rows count once, so that few have to be found again
        np.add.at(totals, np.searchsorted(ordered, rows[more]), counts[more] - 1)
        return [own[ordered >> 32], ordered & 0xFFFFFFFF, totals]

    for batch in batches:
        if batch.num_rows:
            parts.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
        if size >= ENTRIES:
            rows = merge()
            cut = np.searchsorted(rows[0], rows[0][-1])  # more of the last key may follow
            if cut:
                yield tuple(column[:cut] for column in rows)
            parts, size = [[column[cut:] for column in rows]], 0
    if parts:
        yield tuple(merge())


def _write_level(ordered: DataFrame, build: Callable[[np.ndarray, np.ndarray, np.ndarray], str]) -> tuple[Level, int]:
    """Cut (key, next, n) rows, sorted by key within ranges of keys, into files; also returns the sum of n."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, following, counts in _merged(batches):
            entries = 1 + np.count_nonzero(np.diff(keys))
            row = {"first": [int(keys[0])], "entries": [entries], "total": [int(counts.sum())], "file": [build(keys, following, counts)]}
            yield pa.RecordBatch.from_pydict(row)

    found = sorted(ordered.mapInArrow(write, "first long, entries long, total long, file string").collect())
    sizes = np.array([r["entries"] for r in found], np.int64)
    level = Level(np.array([r["first"] for r in found], np.int64), np.cumsum(sizes) - sizes, [r["file"] for r in found])
    return level, sum(r["total"] for r in found)


def train_ngrams(docs: DataFrame, text: str = "text", weight: float = WEIGHT) -> NgramModel:
    """Count the words, pairs and triples of words of all texts and write the trie to the checkpoint folder.

    Letters A to Z count as lower case; words are parted by ASCII white space.  A null
    text counts as empty, and has only its end.  No rows give a model without words.
    """
    texts, folder = docs.select(text), run_folder(docs.sparkSession, "ngram-trie")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches, 0):
            yield pa.RecordBatch.from_pydict({"key": found.distinct.astype(np.int64), "n": np.bincount(found.place)})

    def word_file(keys: np.ndarray, _: np.ndarray, counts: np.ndarray) -> str:
        return _save(folder, _named("hash", EliasFano.encode(keys)) | {"count": counts})

    counted = texts.mapInArrow(words, "key long, n long").groupBy("key").agg(F.lit(0).cast("long").alias("next"), F.sum("n").alias("n"))
    path = run_folder(docs.sparkSession, "word-counts")
    counted.write.parquet(path)  # read twice, as ranges are drawn from a sample
    counted = docs.sparkSession.read.parquet(path)
    level, tokens = _write_level(counted.repartitionByRange("key").sortWithinPartitions("key"), word_file)
    distinct = int(level.before[-1]) + len(_part(_mapped(level.files[-1]), "hash")) if level.files else 0
    if distinct >= 1 << 31:
        raise ValueError("more than 2**31 distinct words")

    def some_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches, 0):
            word, before, _ = _pairs(found, level)
            yield pa.RecordBatch.from_pydict({"key": (before << 32 | word)[::100]})

    tasks = min(tokens // TASK_TOKENS + 1, TASKS)
    sample = texts.sample(min(1.0, SAMPLE / max(tokens, 1)), seed=1).mapInArrow(some_pairs, "key long") if tasks > 1 else None
    seen = np.sort(sample.toArrow()["key"].to_numpy()) if sample else np.zeros(0, np.int64)
    cuts = seen[len(seen) * np.arange(1, tasks) // tasks] if len(seen) else seen

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches, 0):
            numbers, _ = _word_numbers(level, found.distinct)
            first, second, third, counts = _triples(found)
            keys = numbers[first] << 32 | numbers[second]
            task = np.searchsorted(cuts, keys, "right").astype(np.int32)
            # The next word and the count share a column, as rows then take less space in the shuffle.
            rest = np.append(0, numbers + 1)[third] << 32 | counts
            yield pa.RecordBatch.from_pydict({"task": task, "rest": rest, "key": keys})

    def count_of(arrays: dict, before: int, keys: np.ndarray) -> np.ndarray:
        return arrays["count"][keys - before]

    by_number = Level(level.before, level.before, level.files)

    def successor_file(keys: np.ndarray, third: np.ndarray, counts: np.ndarray) -> str:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        pairs, each = np.add.reduceat(counts, starts), np.diff(starts, append=len(keys))
        first, second = keys[starts] >> 32, keys[starts] & 0xFFFFFFFF
        numbers, place = np.unique(second, return_inverse=True)
        share = (_lookup(by_number, numbers, count_of, 0)[place] + 1) / (tokens + distinct + 1)
        chance = (pairs + weight * share) / (_lookup(by_number, first, count_of, 0) + weight)
        follows = third > 0
        after = (counts / (np.repeat(pairs, each) + weight))[follows]
        runs = np.append(0, np.cumsum(np.add.reduceat(follows.astype(np.int64), starts)))
        # Runs of all first words from the smallest to the largest here, some of them empty.
        arrays = _successors("second", np.searchsorted(first, np.arange(first[0], first[-1] + 2)), second)
        arrays |= _successors("third", runs, third[follows] - 1) | {"from": first[:1]}
        return _save(folder, arrays | {"steps": _steps(chance), "third-steps": _steps(after)})

    counted = texts.mapInArrow(triples, "task int, rest long, key long").repartitionById(tasks, "task")
    # One number is much quicker to sort by than two; the next words of a pair are sorted with its file.
    following, n = F.shiftright("rest", 32).alias("next"), F.col("rest").bitwiseAND(0xFFFFFFFF).alias("n")
    ordered = counted.sortWithinPartitions("key").select("key", following, n)
    successors, _ = _write_level(ordered, successor_file)
    return NgramModel(level, successors, tokens, distinct)


def _second_words(arrays: dict, _: int, keys: np.ndarray) -> np.ndarray:
    """Each pair's place in its file and the steps of its probability, in one number; -1 if it is new."""
    at, found = _find(arrays, "second", (keys >> 32) - int(arrays["from"][0]), keys & 0xFFFFFFFF)
    return np.where(found, at << 16 | arrays["steps"][at], -1)


def _third_words(arrays: dict, _: int, keys: np.ndarray, places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Steps of the words' shares among those after a pair, -1 for words that never followed it."""
    at, found = _find(arrays, "third", places, words)
    return np.where(found, arrays["third-steps"][at].astype(np.int64), -1) if found.any() else np.full(len(keys), -1)


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text", weight: float = WEIGHT) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    The scores are log10 probabilities of the whole text, its end included:
    ``base_score`` by single words, ``score`` by the trie.  ``weight`` must be the one the
    model was trained with.  A null text counts as empty.  Repeated rows are kept, and
    columns of ``docs`` with the new names are replaced.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    names = [c for c in docs.columns if c not in added]
    rows = docs.select(*names)
    total = model.tokens + model.distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens in _blocks(batches, names.index(text)):
            word, before, (count, context) = _pairs(tokens, model.words)
            sizes = tokens.sizes
            base = np.log10((count + 1) / total)
            found = base + np.log10(weight / (context + weight))
            pairs, place = np.unique(np.where((word >= 0) & (before >= 0), before << 32 | word, -1), return_inverse=True)
            entries = _lookup(model.successors, pairs, _second_words, -1)
            own, starts = entries[place], np.cumsum(sizes) - sizes
            found = np.where(own >= 0, (own & 0xFFFF) * -STEP, found)
            # The pair before a word is its context, but for the first word of a text.
            known = np.append(False, own[:-1] >= 0)
            known[starts] = False
            after = np.flatnonzero(known)
            last = after - 1
            pair_count = 10 ** found[last] * (context[last] + weight) - weight * 10 ** base[last]
            triples, which = np.unique(place[last] << 32 | word[after] + 1, return_inverse=True)
            pair, third = triples >> 32, (triples & 0xFFFFFFFF) - 1
            steps = _lookup(model.successors, pairs[pair], _third_words, -1, entries[pair] >> 16, third)[which]
            left = weight / (pair_count + weight) * 10 ** found[after]
            found[after] = np.log10(left + np.where(steps >= 0, 10 ** (steps * -STEP), 0))
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, found)]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, [sizes, *sums])], names=[*names, *added])

    new = T.StructType().add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return rows.mapInArrow(score, T.StructType(rows.schema.fields + new.fields))
