"""Kernels behind template mining: grouping lines into templates, and merging templates.

Both work on token lists of one length and look templates up in an inverted index: for
every position and token, the templates that have that token there.  Adding up the index
entries of a line's tokens gives what it shares with every template at once.  Memory holds
templates only, never lines, and no token that is in no template.

Mining takes a line to the most similar template, in shared tokens per constant position,
if the similarity reaches the template's threshold and they share at least ``depth - 3``
tokens.  Positions that differ become ``<*>``.  Otherwise the line starts a template.  A
position with ``max_children`` different tokens already counts as variable: a new template
has ``<*>`` there.

Merging joins each partial template into the most similar merged one if the similarity
reaches the partial's own threshold; ties go to the oldest.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Sequence

import numpy as np

WILDCARD = "<*>"
#: Line patterns a miner remembers at most.
REMEMBERED = 10_000


class TemplateIndex:
    """Templates of ``n_tokens`` tokens by position and token."""

    def __init__(self, n_tokens: int) -> None:
        self.tokens: list[list[str]] = []
        self.constants = array("q")  # per template: positions that are not <*>
        self._having: list[dict[str, array]] = [{} for _ in range(n_tokens)]

    def __len__(self) -> int:
        return len(self.tokens)

    def pattern(self, tokens: Sequence[str]) -> tuple[str | bool, ...]:
        """What decides how a line compares with the templates: its tokens that are in one, and its wildcards."""
        return tuple([token if token in having else token == WILDCARD for token, having in zip(tokens, self._having)])

    def variety(self, position: int) -> int:
        """Different tokens that templates have at a position."""
        return len(self._having[position])

    def append(self, tokens: list[str]) -> int:
        number = len(self.tokens)
        self.tokens.append(tokens)
        self.constants.append(len(tokens) - tokens.count(WILDCARD))
        for having, token in zip(self._having, tokens):
            if token != WILDCARD:
                having.setdefault(token, array("q")).append(number)
        return number

    def generalize(self, number: int, tokens: Sequence[str]) -> bool:
        """Turn the positions where a template differs from ``tokens`` into wildcards; tells whether there were any."""
        own, before = self.tokens[number], self.constants[number]
        for position, (token, other) in enumerate(zip(own, tokens)):
            if token != other and token != WILDCARD:
                having = self._having[position]
                having[token].remove(number)
                if not having[token]:
                    del having[token]
                own[position] = WILDCARD
                self.constants[number] -= 1
        return self.constants[number] < before

    def compare(self, tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The templates that are like ``tokens`` at all, the oldest first.

        For each: its number, the tokens it shares, its constant positions, and the share
        of these that is the same.  A template of wildcards only is like a line of
        wildcards only, and unlike others.
        """
        constants = np.frombuffer(self.constants, np.int64) if self.constants else np.zeros(0, np.int64)
        hits = [np.frombuffer(having[token], np.int64) for having, token in zip(self._having, tokens) if token in having]
        if not hits:
            wild = all(token == WILDCARD for token in tokens)
            found = np.flatnonzero(constants == 0) if wild else np.zeros(0, np.int64)
            return found, np.zeros(len(found), np.int64), constants[found], np.ones(len(found))
        every = np.concatenate(hits)
        if 8 * len(every) < len(self):
            found, shared = np.unique(every, return_counts=True)
        else:  # so many that counting for all templates is faster than sorting
            counts = np.bincount(every)
            found = np.flatnonzero(counts)
            shared = counts[found]
        return found, shared, constants[found], shared / constants[found]


class TemplateMiner:
    """Groups lines of ``n_tokens`` tokens into templates, one ``add`` per line.

    With ``auto_st`` a template's threshold rises from ``st`` towards 1 with its share of
    wildcards, so that a vague template does not draw in ever more lines.
    """

    def __init__(self, n_tokens: int, depth: int = 5, max_children: int = 100, st: float = 0.5, auto_st: bool = False):
        self.n = n_tokens
        self.least_shared = max(0, depth - 3)
        self.max_children = max_children
        self.default_st = st
        self.auto_st = auto_st
        self.index = TemplateIndex(n_tokens)
        self.count: list[int] = []
        # Patterns of lines that fit a template as it stands, with its number; valid until a template changes.
        self._fitting: dict[tuple[str | bool, ...], int] = {}

    @property
    def size(self) -> int:
        return len(self.index)

    @property
    def tokens(self) -> list[list[str]]:
        return self.index.tokens

    @property
    def st(self) -> np.ndarray:
        """The threshold of every template."""
        return self._thresholds(np.array(self.index.constants, np.int64))

    def _thresholds(self, constants: np.ndarray) -> np.ndarray:
        wild = 1 - constants / self.n if self.auto_st else np.zeros(len(constants))
        return self.default_st + (1 - self.default_st) * wild

    def _most_similar(self, tokens: Sequence[str]) -> int | None:
        """The best template that takes the line; ties go to more shared tokens, then to the oldest."""
        found, shared, constants, similar = self.index.compare(tokens)
        near = (similar >= self._thresholds(constants)) & (shared >= np.minimum(self.least_shared, constants))
        if not near.any():
            return None
        best = np.flatnonzero(near & (similar == similar[near].max()))
        return int(found[best[np.argmax(shared[best])]])

    def add(self, tokens: Sequence[str], weight: int = 1) -> int:
        """Take one line, standing for ``weight`` copies; returns its template's number."""
        if len(tokens) != self.n or self.n == 0:
            raise ValueError("token count does not match the group")
        pattern = self.index.pattern(tokens)
        number = self._fitting.get(pattern)
        if number is not None:
            self.count[number] += weight
            return number
        number = self._most_similar(tokens)
        if number is None:
            varied = [
                WILDCARD if having >= self.max_children else token
                for token, having in zip(tokens, map(self.index.variety, range(self.n)))
            ]
            number = self._most_similar(varied) if varied != list(tokens) else None
            if number is None:
                self._fitting.clear()
                self.count.append(weight)
                return self.index.append(varied)
        if self.index.generalize(number, tokens) or len(self._fitting) >= REMEMBERED:
            self._fitting.clear()
        else:
            self._fitting[pattern] = number
        self.count[number] += weight
        return number

    def template(self, number: int) -> str:
        return " ".join(self.tokens[number])

    def export(self) -> list[tuple[int, int, str, int, float]]:
        """``(ordinal, number, template, count, st)`` in order of creation."""
        return [(i, i, self.template(i), self.count[i], float(s)) for i, s in enumerate(self.st)]

    def to_state(self) -> dict:
        return {"templates": [[tokens, count] for tokens, count in zip(self.tokens, self.count)]}

    @classmethod
    def from_state(cls, state: dict, n_tokens: int, depth: int, max_children: int, st: float, auto_st: bool) -> "TemplateMiner":
        miner = cls(n_tokens, depth, max_children, st, auto_st)
        for tokens, count in state["templates"]:
            miner.index.append(list(tokens))
            miner.count.append(count)
        return miner


class TemplateMerger:
    """The merge of partial templates of one length, in the order given."""

    def __init__(self, n_tokens: int, default_st: float = 0.5):
        self.n = n_tokens
        self.default_st = default_st
        self.index = TemplateIndex(n_tokens)
        self.count: list[int] = []
        self.st: list[float] = []

    @property
    def size(self) -> int:
        return len(self.count)

    def add(self, tokens: Sequence[str], count: int, st: float | None) -> int:
        """Merge one partial; returns the 0-based merged template it joined or created."""
        if len(tokens) != self.n:
            raise ValueError("token count does not match the group")
        threshold = self.default_st if st is None or (isinstance(st, float) and math.isnan(st)) else st
        if self.count:
            found, _, _, similar = self.index.compare(tokens)
            # argmax takes the first of equals, the oldest; where all are unlike, that is number 0
            best, score = (int(found[np.argmax(similar)]), similar.max()) if len(found) else (0, 0.0)
            if score >= threshold:
                self.index.generalize(best, tokens)
                self.count[best] += count
                return best
        self.count.append(count)
        self.st.append(threshold)
        return self.index.append(list(tokens))

    def export(self) -> list[tuple[int, str, int]]:
        """``(template_id, template, count)`` with ids from 1 in creation order."""
        return [(i + 1, " ".join(t), c) for i, (t, c) in enumerate(zip(self.index.tokens, self.count))]


def mine_sequence(
    lines: Iterable[Sequence[str] | str],
    depth: int = 5,
    max_children: int = 100,
    st: float = 0.5,
    auto_st: bool = False,
) -> dict[int, TemplateMiner]:
    """Fold lines of any lengths in order; one miner per token count."""
    miners: dict[int, TemplateMiner] = {}
    for line in lines:
        tokens = line.split() if isinstance(line, str) else list(line)
        if not tokens:
            continue
        m = miners.get(len(tokens))
        if m is None:
            m = miners[len(tokens)] = TemplateMiner(len(tokens), depth, max_children, st, auto_st)
        m.add(tokens)
    return miners
