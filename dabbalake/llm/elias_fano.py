"""Elias-Fano coding of ascending integers: about 2 + log2(largest / count) bits each."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

#: Bits of the upper part between two counts that ``select`` starts from.
SAMPLE = 4096


@dataclass(frozen=True)
class EliasFano:
    """``count`` ascending integers from 0; the lower bits stand in full, the upper ones in unary."""

    count: int
    width: int  # lower bits of each value
    lower: bytes
    upper: bytes
    samples: bytes  # ones before each SAMPLE bits of the upper part, as unsigned 32-bit integers

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        width = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        bits[places] = 1
        before = np.searchsorted(places, np.arange(0, len(bits), SAMPLE))
        return cls(n, width, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(bits).tobytes(), before.astype("<u4").tobytes())

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(index), dtype=np.int64)
        raw = np.frombuffer(self.lower, dtype=np.uint8)
        places = index[:, None] * self.width + np.arange(self.width)
        bits = (raw[places >> 3] >> (7 - (places & 7))) & 1
        return (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1)

    def all(self) -> np.ndarray:
        """Every value."""
        if not self.count:
            return np.zeros(0, dtype=np.int64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.upper, dtype=np.uint8)))
        index = np.arange(self.count)
        return ((places - index) << self.width) + self._low(index)

    def select(self, i: int) -> int:
        """The value at position ``i``, from one stretch of the upper part."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        before = np.frombuffer(self.samples, dtype="<u4")
        block = int(np.searchsorted(before, i, side="right")) - 1
        part = np.unpackbits(np.frombuffer(self.upper, dtype=np.uint8)[block * SAMPLE // 8 : (block + 1) * SAMPLE // 8])
        place = block * SAMPLE + int(np.flatnonzero(part)[i - int(before[block])])
        return ((place - i) << self.width) + int(self._low(np.array([i]))[0])

    def position(self, value: int) -> int:
        """How many values are smaller than ``value``."""
        return bisect_left(range(self.count), value, key=self.select)
