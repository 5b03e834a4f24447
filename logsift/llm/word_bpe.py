"""Byte pair encoding by proposal and check.

For a tokenizer file of the ``tokenizers`` library that marks word ends, each new word
first gets the tokens of greedy longest match.  That proposal is the right encoding if
and only if every two neighbouring tokens are what their joined text encodes to.  Such
pairs recur in many words, so the verdicts are looked up for all words at once, and only
words with a failing pair go through the merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Distinct words, and verdicts on pairs, that a process remembers, and words kept when those are too many.
_WORDS, _PAIRS, _KEPT = 600_000, 2_000_000, 300_000
#: Bytes of text taken at a time.
_PART = 1 << 20


def _numbering(known: dict[bytes, int]) -> defaultdict[bytes, int]:
    """Numbers words in the order in which they are first looked up."""
    numbers = defaultdict(None, known)
    numbers.default_factory = numbers.__len__
    return numbers


class WordBpe:
    """Encodes and decodes as the library does without special tokens being added."""

    def __init__(self, path: str) -> None:
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer, library.pre_tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec.get("decoder"):
            raise ValueError("a tokenizer file with a decoder of its own is not supported")
        model = spec["model"]
        self._end = model["end_of_word_suffix"] or ""
        self._vocabulary: dict[str, int] = model["vocab"]
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self._longest = max(map(len, self._vocabulary))
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added_pattern = re.compile("(" + "|".join(sorted(map(re.escape, self._added), key=len, reverse=True)) + ")")
        names = {i: s for s, i in (self._vocabulary | self._added).items()}
        self._names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self._texts = pa.array(self._names.tolist(), pa.string())
        self._fits: dict[int, bool] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._known = _numbering({})
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep only the words and pieces met first, among which are the common ones."""
        if len(self._pieces) > _WORDS:
            self._pieces = dict(islice(self._pieces.items(), _KEPT))
        if len(self._known) > _WORDS:
            self._known = _numbering(dict(islice(self._known.items(), _KEPT)))
            self._lengths = self._lengths[:_KEPT].copy()
            self._ids = self._ids[: self._lengths.sum()].copy()

    def merge(self, symbols: list[str]) -> list[int]:
        """Exact encoding: join the pair of the lowest rank, the leftmost first, until none is left."""
        n = len(symbols)
        parts: list[str | None] = list(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        waiting = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if (r := self._ranks.get(p)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (rank := self._ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(waiting, (rank, a, (parts[a], parts[b])))
        # A character that the vocabulary lacks has no id, and so leaves none.
        return [self._vocabulary[p] for p in parts if p is not None and p in self._vocabulary]

    def _symbols(self, text: str) -> list[str]:
        """The characters of a token or word; a word end belongs to the last one."""
        ends = bool(self._end) and text.endswith(self._end) and len(text) > len(self._end)
        body = text[: -len(self._end)] if ends else text
        return [*body[:-1], body[-1] + self._end] if ends else list(body)

    def propose(self, word: str) -> list[int] | None:
        """Greedy longest match over a word without its end mark; None if a character has no token."""
        found, at, n, vocabulary = [], 0, len(word), self._vocabulary
        while at < n:
            stop = n
            token = vocabulary.get(word[at:] + self._end) if n - at <= self._longest else None
            if token is None:
                for stop in range(min(n - 1, at + self._longest), at, -1):
                    if (token := vocabulary.get(word[at:stop])) is not None:
                        break
                else:
                    return None
            found.append(token)
            at = stop
        return found

    def _pair_fits(self, pair: int) -> bool:
        a, b = pair >> 32, pair & 0xFFFFFFFF
        return self.merge(self._symbols(self._names[a]) + self._symbols(self._names[b])) == [a, b]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """The ids of words as the pre-tokenizer leaves them."""
        proposals = [self.propose(w) for w in words]
        sizes = np.fromiter((len(p or ()) for p in proposals), np.int64, len(words))
        tokens = np.fromiter((t for p in proposals if p for t in p), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        if len(self._fits) > _PAIRS:
            self._fits = {}
        for pair in pairs.tolist():
            if pair not in self._fits:
                self._fits[pair] = self._pair_fits(pair)
        fits = np.fromiter((self._fits[p] for p in pairs.tolist()), bool, len(pairs))
        failed = set(owner[inner[~fits[place]]].tolist()) | {i for i, p in enumerate(proposals) if p is None}
        for i in failed:
            proposals[i] = self.merge(self._symbols(words[i] + self._end))
        return proposals

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode text between white space, each piece with the tokens it holds literally."""
        pieces: list[str] = []
        plan: list[list[int]] = []  # per chunk: added tokens as -1 - id, and indexes of pieces
        for chunk in chunks:
            own: list[int] = []
            text = chunk.decode("utf-8", "replace")
            for part in self._added_pattern.split(text) if self._added else [text]:
                if part in self._added:
                    own.append(-1 - self._added[part])
                elif part:
                    plain = self._normalize.normalize_str(part) if self._normalize else part
                    for piece, _ in self._split.pre_tokenize_str(plain):
                        own.append(len(pieces))
                        pieces.append(piece)
            plan.append(own)
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self._pieces]
        self._pieces.update(zip(new, map(tuple, self.encode_words(new)), strict=True))
        ids = [[i for k in own for i in ([-1 - k] if k < 0 else self._pieces[pieces[k]])] for own in plan]
        self._lengths = np.append(self._lengths, [len(i) for i in ids]).astype(np.int64)
        self._ids = np.append(self._ids, np.fromiter((t for i in ids for t in i), np.uint32))

    def encode_all(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The ids of each text as little-endian bytes, and the text that they decode to; null counts as empty.

        Decoding joins tokens by spaces, as the library does for a file without a decoder.
        """
        self._forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = split.flatten().cast(pa.binary()).dictionary_encode()
        words = found.dictionary.to_pylist()
        codes = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        new = list(islice(self._known, len(self._lengths), None))
        if new:
            self._learn(new)
        # First the ids of each different word, then those of all words from there.
        some, stops = _gather(self._ids, np.cumsum(self._lengths) - self._lengths, self._lengths, codes)
        sizes, places = self._lengths[codes], found.indices.to_numpy()
        ids, ends = _gather(some, stops - sizes, sizes, places)

        words_before = split.offsets.to_numpy() - split.offsets[0].as_py()
        edges = np.append(0, ends)[words_before].astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(edges), self._texts.take(pa.array(ids)))
        buffers = [None, pa.py_buffer(4 * edges), pa.py_buffer(ids.astype("<u4"))]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers), pc.binary_join(tokens, " ")


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words in a row, and where each word's end among them."""
    own = sizes[codes]
    stops = np.cumsum(own)
    return ids[np.repeat(starts[codes] - (stops - own), own) + np.arange(own.sum())], stops


@lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """One encoder per process, so that its words outlast a task."""
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``ids`` and ``decoded``, the text those ids stand for.

    ``ids`` are unsigned 32-bit integers, little-endian.  A null or empty text has no
    ids and decodes to an empty text.  Repeated rows are kept; columns named like the
    new ones are replaced.
    """
    names = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    rows = docs.select(*names, F.col(text).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            sizes, at = pc.fill_null(pc.binary_length(batch.column(len(names))), 0).to_numpy(), 0
            while at < batch.num_rows:  # some megabytes at a time, and always one text
                part = batch.slice(at, max(1, int(np.searchsorted(np.cumsum(sizes[at:], dtype=np.int64), _PART))))
                new = bpe.encode_all(part.column(len(names)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=[*names, "ids", "decoded"])
                at += part.num_rows

    new = T.StructType().add("ids", "binary").add("decoded", "string")
    return rows.mapInArrow(encode, T.StructType(rows.schema.fields[:-1] + new.fields))
