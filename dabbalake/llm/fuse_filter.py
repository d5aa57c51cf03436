"""Binary fuse filters: about nine bits a key say whether a key may be in a fixed set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dabbalake.llm.words import mix


@dataclass(frozen=True)
class FuseFilter:
    """One byte for each place; a key is held if the bytes at its three places combine to its fingerprint."""

    seed: int
    segment: int  # places of a segment, a power of two
    segments: int  # segments that a key's first place can lie in
    table: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = mix(keys ^ mix(np.array([self.seed], dtype=np.uint64)))
        first = ((hashed >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)).astype(np.int64)
        low = np.uint64(self.segment - 1)
        inner = mix(hashed)
        offsets = [(inner >> np.uint64(21 * k) & low).astype(np.int64) for k in range(3)]
        return np.stack([(first + k) * self.segment + offsets[k] for k in range(3)], axis=1), (hashed & np.uint64(255)).astype(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that are not in the set; true for one other key in 256."""
        if not len(self.table):
            return np.zeros(len(keys), dtype=bool)
        places, prints = self._places(np.asarray(keys, dtype=np.uint64))
        return np.bitwise_xor.reduce(self.table[places], axis=1) == prints

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter of the distinct 64-bit ``keys``; another seed is tried when one fails."""
        keys = np.unique(np.asarray(keys, dtype=np.uint64))
        if not len(keys):
            return cls(0, 1, 1, np.zeros(0, dtype=np.uint8))
        size = len(keys)
        segment = min(1 << 18, 1 << max(2, int(np.log(size) / np.log(3.33) + 2.25)))
        room = int(size * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(size, 2)))) + 8
        seed = 1
        while True:
            made = cls(seed, segment, max(1, -(-room // segment) - 2), np.zeros(0, dtype=np.uint8))
            table = made._solve(keys)
            if table is not None:
                return cls(seed, segment, made.segments, table)
            seed += 1
            room += room // 32  # small sets may need a little more

    def _solve(self, keys: np.ndarray) -> np.ndarray | None:
        """Peels keys that have a place of their own until none is left, then fills the places backwards."""
        places, prints = self._places(keys)
        size = (self.segments + 2) * self.segment
        held = np.bincount(places.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)  # combined numbers of the keys at a place
        for k in range(3):
            np.bitwise_xor.at(owner, places[:, k], np.arange(len(keys)))
        peeled, alone = [], np.flatnonzero(held == 1)
        left = len(keys)
        while len(alone):
            chosen, first = np.unique(owner[alone], return_index=True)
            peeled.append((chosen, alone[first]))
            left -= len(chosen)
            touched = places[chosen].ravel()
            np.subtract.at(held, touched, 1)
            np.bitwise_xor.at(owner, touched, np.repeat(chosen, 3))
            touched = np.unique(touched)
            alone = touched[held[touched] == 1]
        if left:
            return None
        table = np.zeros(size, dtype=np.uint8)
        for chosen, place in reversed(peeled):
            table[place] = 0
            table[place] = np.bitwise_xor.reduce(table[places[chosen]], axis=1) ^ prints[chosen]
        return table
