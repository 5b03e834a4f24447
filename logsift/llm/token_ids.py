"""Token ids of whole texts, by a byte-level tokenizer file of the ``tokenizers`` library.

Such a tokenizer never joins text across a space before a word, so each word (with that
space) has the same ids wherever it stands.  The library therefore encodes each distinct
word once, and the texts' ids are gathered from those.  Arrow finds the distinct words of
many texts at once.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_SPACE = "\t-\r \x85\xa0  -     　"
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BETWEEN = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
#: A word of letters, and punctuation after it: the tokenizer always parts these two, and nothing within them.
_PLAIN = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: The character by which byte-level vocabularies write each byte: its own if that is visible, else one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_LETTERS = "".join(chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256))
#: Characters taken at a time, distinct words remembered, and words kept when those are too many.
_PART, _REMEMBERED, _KEPT = 1 << 22, 400_000, 200_000


class _Codes(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists them."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()) -> None:
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class TextEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` of the tokenizer file does."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            self._added = [t["content"] for t in json.load(f)["added_tokens"]]
        # Plain words can skip the search for word parts if the file has the usual one.
        usual = self._tokenizer.normalizer is None and type(self._tokenizer.pre_tokenizer) is ByteLevel
        self._model = self._tokenizer.model if usual else None
        names = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._spaced = np.array([(name or "").startswith("Ġ") for name in names])
        self._clear()

    def _clear(self) -> None:
        self._codes = _Codes()
        self._ids = np.zeros(0, np.uint32)
        self._lengths, self._starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Whether white space, or nothing, follows a word's first space or ends the word.
        self._open_start, self._open_end = np.zeros(0, bool), np.zeros(0, bool)

    def _forget(self) -> None:
        """If too much is remembered, keep only the words met first, among which are the common ones."""
        if len(self._codes) <= _REMEMBERED and len(self._ids) <= 8 * _REMEMBERED:
            return
        used = int((self._starts[:_KEPT] + self._lengths[:_KEPT]).max())
        if used > 4 * _REMEMBERED:
            return self._clear()
        self._codes = _Codes(islice(self._codes.items(), _KEPT))
        self._ids = self._ids[:used].copy()
        self._lengths, self._starts = self._lengths[:_KEPT].copy(), self._starts[:_KEPT].copy()
        self._open_start, self._open_end = self._open_start[:_KEPT].copy(), self._open_end[:_KEPT].copy()

    def _learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        words, self._codes.new = self._codes.new, []
        if not words:
            return
        letters = [match.end(1) if self._model and (match := _PLAIN.fullmatch(w)) else 0 for w in words]
        direct = np.array(letters) > 0
        open_start = np.array([not at and w[:1] == " " and not w[1:2].strip() for w, at in zip(words, letters)])
        open_end = np.array([not at and not w[-1:].strip() for w, at in zip(words, letters)])
        # Other words after a space are encoded as one text, where each starts at a token with a space.
        joined = np.array([w[:1] == " " for w in words]) & ~open_start & ~open_end & ~direct
        text = "".join(compress(words, joined))
        found = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        starts = np.flatnonzero(self._spaced[found])
        if len(starts) != joined.sum():
            joined[:], found, starts = False, found[:0], starts[:0]
        alone = ~joined & ~direct
        other = [e.ids for e in self._tokenizer.encode_batch_fast(list(compress(words, alone)), add_special_tokens=False)]
        plain, stops = self._plain_ids(list(compress(words, direct)), list(compress(letters, direct)))
        lengths, places = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        lengths[joined], places[joined] = np.diff(np.append(starts, len(found))), starts
        lengths[alone], lengths[direct] = [len(i) for i in other], np.diff(stops, prepend=0)
        places[direct] = len(found) + stops - lengths[direct]
        places[alone] = len(found) + len(plain) + np.cumsum(lengths[alone]) - lengths[alone]
        self._starts = np.append(self._starts, len(self._ids) + places)
        self._lengths = np.append(self._lengths, lengths)
        self._ids = np.concatenate([self._ids, found.astype(np.uint32), plain, np.fromiter(chain.from_iterable(other), np.uint32)])
        self._open_start, self._open_end = np.append(self._open_start, open_start), np.append(self._open_end, open_end)

    def _plain_ids(self, words: list[str], letters: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words in a row, and where each word's end; ``letters`` says where punctuation starts."""
        ids, stops = array("I"), array("q")
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        split = self._model.tokenize
        ends = [word[at:] for word, at in zip(words, letters)]
        known = {end: array("I", [token.id for token in split(end)]) for end in set(ends)}
        # Ends of lines part the words here; no plain word holds one.
        text = "\n".join([word[:at] for word, at in zip(words, letters)])
        for word, end in zip(codecs.charmap_decode(text.encode(), "strict", _LETTERS)[0].split(_LETTERS[10]), ends):
            ids.extend([token.id for token in split(word)])
            ids.extend(known[end])
            stops.append(len(ids))
        return np.array(ids, np.uint32), np.array(stops, np.int64)

    def _gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and where each word's end among them."""
        sizes = self._lengths[codes]
        stops = np.cumsum(sizes)
        return self._ids[np.repeat(self._starts[codes] - (stops - sizes), sizes) + np.arange(sizes.sum())], stops

    def _part(self, text: str) -> np.ndarray:
        self._forget()
        words = _WORDS.findall(text)
        codes = np.fromiter(map(self._codes.__getitem__, words), np.int64, len(words))
        self._learn()
        return self._gather(codes)[0]

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate([self._part(part) for part in _parts(text)])

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; texts of up to some megabytes are taken together.  Null counts as empty."""
        texts = pc.fill_null(texts, "")
        sizes, at = pc.binary_length(texts).to_numpy(), 0
        while at < len(texts):
            count = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), _PART)))
            yield from self._together(texts.slice(at, count)) if sizes[at] < _PART else [self.encode(texts[at].as_py())]
            at += count

    def _together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Texts cut before every space; one that has other white space beside such a space is encoded alone."""
        self._forget()
        cut = pc.split_pattern(texts, " ")
        edges = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        first, last = edges[:-1], edges[1:] - 1
        found = cut.flatten().dictionary_encode()
        number = self._codes.__getitem__
        words = (" " + found.dictionary.to_numpy(zero_copy_only=False)).tolist()
        codes = np.fromiter(map(number, words), np.int64, len(words))[found.indices.to_numpy()]
        codes[first] = [number(w) for w in found.take(pa.array(first)).to_pylist()]
        self._learn()
        open_ends = self._open_end[codes]
        open_ends[last] = False
        alone = np.add.reduceat(self._open_start[codes] | open_ends, first) > 0
        for token in self._added:
            alone |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        ids, stops = self._gather(codes)
        for row, part in enumerate(np.split(ids, stops[last[:-1]])):
            yield self.encode(texts[row].as_py()) if alone[row] else part


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end before the space of a word."""
    start = 0
    while len(text) - start > _PART and (cut := _BETWEEN.search(text, start + _PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per process, so that its words outlast a task.

    Each core has such a process, so threads of the library would only wait for each other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
