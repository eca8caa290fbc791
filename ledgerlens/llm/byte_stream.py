"""Documents as arrays of bytes: their words, and every byte with the bytes before it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

DEPTH = 5
END = 10  # a newline closes each document; no word holds one
CHUNK_BYTES = 1 << 20
SPACE = 32


def _constants(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and powers of an odd number and of its inverse."""
    root = np.uint64(0x9E3779B97F4A7C13)
    inverse = np.uint64(pow(int(root), -1, 2**64))
    letters = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
    return letters, *(np.multiply.accumulate(np.concatenate(
        [np.ones(1, np.uint64), np.full(size, base)])) for base in (root, inverse))


@dataclass
class Stream:
    """Whole documents in a row, each closed by ``END`` and led by ``DEPTH`` more of them."""

    data: np.ndarray
    starts: np.ndarray  # each document's first byte
    ends: np.ndarray  # one past its ``END``

    @classmethod
    def of(cls, texts: list[str]) -> Stream:
        """Lower-cases A-Z and joins the words, which ASCII white space parts, by one space."""
        lead = bytes([END]) * DEPTH
        docs = [b" ".join(t.encode("utf-8", "replace").lower().split()) + b"\n" for t in texts]
        lengths = np.array([len(doc) for doc in docs], np.int64)
        ends = np.cumsum(lengths + DEPTH)
        data = np.frombuffer(lead + lead.join(docs) if docs else b"", np.uint8)
        return cls(data, ends - lengths, ends)

    def sums(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Totals per document of values that lie at ascending places ``at``."""
        total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
        return total[np.searchsorted(at, self.ends)] - total[np.searchsorted(at, self.starts)]

    @cached_property
    def places(self) -> np.ndarray:
        """Where the documents' own bytes lie, without those that lead them."""
        own = np.ones(len(self.data), bool)
        for lead in range(1, DEPTH + 1):
            own[self.starts - lead] = False
        return np.flatnonzero(own)

    def contexts(self) -> np.ndarray:
        """A key for every own byte: the bytes before it, the nearest highest, then the byte."""
        wide, at = self.data.astype(np.int64), self.places
        keys = np.zeros(len(self.data), np.int64)
        keys[:] = wide
        for back in range(1, DEPTH + 1):
            keys[back:] |= wide[:-back] << 8 * (DEPTH + 1 - back)
        return keys[at]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash for every word, and the place of its first byte."""
        inside = (self.data != SPACE) & (self.data != END)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        first, after = edges[::2], edges[1::2]
        if len(self.data) >= len(_POWERS[1]):
            _POWERS[:] = _constants(2 * len(self.data))
        letters, up, down = _POWERS
        total = np.concatenate([np.zeros(1, np.uint64),
                                np.cumsum(letters[self.data] * up[:len(self.data)])])
        return ((total[after] - total[first]) * down[first]).view(np.int64), first


_POWERS: list[np.ndarray] = [*_constants(2 * CHUNK_BYTES)]


def streams(texts: list[str]) -> Iterator[tuple[slice, Stream]]:
    """Streams of about ``CHUNK_BYTES`` each over whole documents, with the rows they hold."""
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES:
            yield slice(start, row + 1), Stream.of(texts[start:row + 1])
            start, size = row + 1, 0
    if start < len(texts):
        yield slice(start, len(texts)), Stream.of(texts[start:])


class KeyTable:
    """Values by 64-bit key, looked up for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(len(keys)).bit_length()))
        slots = self._slots(keys)
        self.starts = np.zeros((1 << int(64 - self.shift)) + 1, np.int32)
        np.cumsum(np.bincount(slots, minlength=len(self.starts) - 1), out=self.starts[1:])
        order = np.argsort(slots.astype(np.uint32)).astype(np.int32)
        del slots
        self.keys = np.append(keys[order], 0)
        self.values = np.append(values[order], values.dtype.type(0))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 where the table lacks it."""
        slots = self._slots(keys)
        at, end = self.starts[slots], self.starts[slots + 1]
        found = np.where((self.keys[at] == keys) & (at < end), self.values[at], 0)
        left = np.flatnonzero((self.keys[at] != keys) & (at + 1 < end))
        while len(left):
            at[left] += 1
            here = at[left]
            same = self.keys[here] == keys[left]
            found[left[same]] = self.values[here[same]]
            left = left[~same & (here + 1 < end[left])]
        return found
