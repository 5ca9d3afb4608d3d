"""A minimal perfect hash function that maps ``n`` distinct keys to slots 0 to ``n - 1``.

Keys are hashed into one bit array per level (row). Keys without a collision set their bit, and
colliding keys are rehashed into the next, smaller level. A key's slot is the rank of its bit: the
number of set bits before it. This takes about 3.3 bits and 1.6 level probes per key (Limasset et
al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwater.llm.words import counts_to_offsets, splitmix64

BITS_PER_KEY_AND_ROW = 2


@dataclass(frozen=True)
class PerfectHash:
    row_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct, unsigned 64-bit ``keys``."""
        if not np.diff(np.sort(keys)).all():
            raise ValueError("a perfect hash function needs distinct keys")
        levels = []
        while len(keys):
            size = 64 * math.ceil(BITS_PER_KEY_AND_ROW * len(keys) / 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.frombuffer(bits, "<u8"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bits as little-endian 64-bit integers."""
        header = len(self.row_sizes).to_bytes(8, "little")
        return header + self.row_sizes.tobytes() + self.bits.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the build set get -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        pending, bit_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.row_sizes.tolist()):
            if not len(pending):
                break
            positions = bit_offset + _hash_positions(keys[pending], level, size)
            block = self.bits[positions // 64]
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            ranks = self._set_before[positions // 64] + np.bitwise_count(
                block & (bit_mask - 1)
            )
            found = (block & bit_mask) != 0
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            bit_offset = bit_offset + size
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self.bits))


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(keys, seed=level + 1) % size).astype(np.int64)
