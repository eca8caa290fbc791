"""Static binary-fuse filters: set membership of 64-bit keys in about nine bits each.

A filter answers "maybe" for every key it was built from and for about one in 256 others. It is
built once from an immutable set; see Graf and Lemire, "Binary Fuse Filters" (2022).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser that scatters the keys anew for each seed."""
    h = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(multiplier)
    return h ^ (h >> np.uint64(32))


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int
    segments: int
    prints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        n = len(keys)
        segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
        segments = max(1, math.ceil(n * spare / segment) - 2)
        for seed in range(1, 1000):
            empty = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            if empty._fill(keys):
                return empty
            segments += seed % 8 == 0  # a little more room if several seeds fail
        raise RuntimeError("no seed gives a filter for these keys")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three slots in neighbouring segments, and the fingerprint, for each key."""
        h = _mix(keys, self.seed)
        first = (h >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)
        within = np.stack([h, h >> np.uint64(18), _mix(h, 77)]) & np.uint64(self.segment - 1)
        slots = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(self.segment) + within
        return slots.astype(np.int64), (_mix(h, 99) & np.uint64(255)).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peels off keys that are alone in a slot, round by round, then sets slots backwards."""
        slots, prints = self._places(keys)
        count = np.bincount(slots.ravel(), minlength=len(self.prints))
        names = np.zeros(len(self.prints), np.int64)  # exclusive or of the keys in each slot
        numbers = np.arange(len(keys))
        for row in slots:
            np.bitwise_xor.at(names, row, numbers)
        rounds, left, alone = [], len(keys), np.flatnonzero(count == 1)
        while len(alone):
            peeled, at = np.unique(names[alone], return_index=True)
            rounds.append((peeled, alone[at]))
            left -= len(peeled)
            touched = slots[:, peeled].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(names, touched, np.tile(peeled, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if left:
            return False
        for peeled, own in reversed(rounds):
            self.prints[own] = 0
            others = np.bitwise_xor.reduce(self.prints[slots[:, peeled]], axis=0)
            self.prints[own] = prints[peeled] ^ others
        return True

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that are surely not in the set."""
        slots, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.prints[slots], axis=0) == prints
