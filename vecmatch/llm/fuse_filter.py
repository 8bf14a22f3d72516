"""Static binary fuse filters: set membership at nine bits a key, never missing a member.

(Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", 2022.) Each key has
three slots in neighbouring segments of a table of bytes; the exclusive or of the three is the key's
fingerprint. A key outside the set passes once in 256 times.
"""

from __future__ import annotations

import math

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))  # multipliers of splitmix64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class FuseFilter:
    """A filter over distinct unsigned 64-bit keys."""

    def __init__(self, seed: int, segment: int, table: np.ndarray):
        self.seed, self.segment, self.table = seed, segment, table

    @staticmethod
    def _slots(hashes: np.ndarray, segment: int, size: int) -> np.ndarray:
        """Three slots of each key, one in each of three segments that follow one another."""
        starts = np.uint64(size // segment - 2)
        first = ((hashes >> np.uint64(32)) * starts) >> np.uint64(32)
        within = [(hashes >> np.uint64(shift)) % np.uint64(segment) for shift in (0, 11, 22)]
        return np.stack([(first + np.uint64(i)) * np.uint64(segment) + w for i, w in enumerate(within)]).astype(np.int64)

    @staticmethod
    def _marks(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(29))) * _MIX[1] >> np.uint64(56)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel off keys that have a slot to themselves, layer by layer, then fill slots backwards."""
        keys = np.unique(keys.astype(np.uint64))
        n = len(keys)
        segment = 2 ** max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
        size = (max(1, math.ceil(n * spare / segment)) + 2) * segment
        for seed in range(1, 1000):
            hashes = _mix(keys, seed)
            slots = cls._slots(hashes, segment, size)
            held = np.bincount(slots.ravel(), minlength=size)
            numbers = np.zeros(size, np.int64)  # sum of the key numbers in a slot: with one left, that key
            np.add.at(numbers, slots.ravel(), np.tile(np.arange(n), 3))
            layers, left = [], n
            while left:
                alone = np.flatnonzero(held == 1)
                if not len(alone):
                    break
                out, which = np.unique(numbers[alone], return_index=True)
                layers.append((out, alone[which]))
                np.subtract.at(held, slots[:, out].ravel(), 1)
                np.subtract.at(numbers, slots[:, out].ravel(), np.tile(out, 3))
                left -= len(out)
            if not left:
                table, marks = np.zeros(size, np.uint8), cls._marks(hashes)
                for out, own in reversed(layers):
                    a, b, c = table[slots[:, out]]
                    table[own] = marks[out] ^ a ^ b ^ c  # the own slot still holds zero
                return cls(seed, segment, table)
        raise RuntimeError("no seed gives a filter")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        hashes = _mix(keys, self.seed)
        a, b, c = self.table[self._slots(hashes, self.segment, len(self.table))]
        return (a ^ b ^ c) == self._marks(hashes)

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], "<u4").tobytes() + self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(data, "<u4", 2).tolist()
        return cls(seed, segment, np.frombuffer(data, np.uint8, offset=8))
