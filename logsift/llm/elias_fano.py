"""Elias-Fano coding of sorted numbers, with vectorised access and search.

A number's low bits are stored as they are.  Its high bits become a position in a bit
string: one 1 per number, one 0 per step of the high part.  That takes about two bits a
number beyond the low ones.  Everything is kept in plain arrays, so that a reader can map
them from a file.
"""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """Each value's lowest bits in a row, in 64-bit words, with a spare word at the end."""
    parts = []
    for at in range(0, len(values) if bits else 0, 1 << 14):
        block = values[at : at + (1 << 14), None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)
        parts.append(np.packbits(block.astype(np.uint8), bitorder="little"))
    data = np.concatenate([*parts, np.zeros(16, np.uint8)])
    return data[: len(data) // 8 * 8].view(np.uint64)


class EliasFano:
    """A sorted sequence of unsigned numbers below 2**63; ``arrays`` is all there is to store."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.arrays = arrays
        self._size, self._bits = map(int, arrays["shape"])
        self._low, self._high, self._ones = arrays["low"], arrays["high"], arrays["ones"]
        self._mask = np.uint64((1 << self._bits) - 1)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1) if len(values) else 0
        high = (values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
        string = np.zeros((int(high[-1]) // 64 + 2 if len(values) else 1) * 64, np.uint8)
        string[high] = 1
        words = np.packbits(string, bitorder="little")
        ones = np.cumsum(_ONES[words].reshape(-1, 8).sum(axis=1, dtype=np.int64))
        return cls(
            {
                "shape": np.array([len(values), bits], np.int64),
                "low": _packed(values, bits),
                "high": words.view(np.uint64),
                "ones": np.append(0, ones[:-1]),
            }
        )

    def __len__(self) -> int:
        return self._size

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the set bit (or, without ``ones``, the clear bit) that has ``rank`` before it."""
        before = self._ones if ones else np.arange(len(self._ones)) * 64 - self._ones
        word = np.searchsorted(before, rank, "right") - 1
        bits = self._high[word] if ones else ~self._high[word]
        rest = (rank - before[word]).astype(np.uint8)
        place = np.zeros(len(rank), np.uint8)
        for width in (32, 16, 8, 4, 2, 1):  # the bit lies in the lower or the upper half of what is left
            lower = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            upper = rest >= lower
            rest -= lower * upper
            step = upper * np.uint8(width)
            place += step
            bits = bits >> step
        return word * 64 + place

    def _low_bits(self, index: np.ndarray) -> np.ndarray:
        if not self._bits:
            return np.zeros(len(index), np.uint64)
        at = index * self._bits
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        # Two shifts, as one by 64 is not defined.
        return (self._low[word] >> shift | self._low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)) & self._mask

    def get(self, index: np.ndarray) -> np.ndarray:
        high = (self._select(index, True) - index).astype(np.uint64)
        return high << np.uint64(self._bits) | self._low_bits(index)

    def search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, found) of each value; the index only counts where it was found."""
        values = values.astype(np.uint64)
        if not self._size:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        last = self.get(np.array([self._size - 1]))[0]
        inside = np.minimum(values, last)
        high, low = (inside >> np.uint64(self._bits)).astype(np.int64), inside & self._mask
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - (high - 1), 0)
        end = self._select(high, False) - high
        stop, active = end.copy(), np.flatnonzero(start < end)
        while len(active):
            a, b = start[active], stop[active]
            middle = (a + b) // 2
            less = self._low_bits(middle) < low[active]
            start[active], stop[active] = np.where(less, middle + 1, a), np.where(less, b, middle)
            active = active[start[active] < stop[active]]
        found = (start < end) & (values <= last)
        found &= self._low_bits(np.minimum(start, self._size - 1)) == low
        return start, found
