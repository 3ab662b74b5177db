"""A minimal perfect hash of 64-bit keys: each of ``n`` keys has its own slot in ``0..n-1``.

Keys are dropped into a bit array somewhat larger than their number; those that fall on a
bit of their own are done, the others go on to the next, smaller array. A key's slot is
the number of set bits before its own. A stored count per 64 bits gives that number
without a scan, so a lookup takes the same time in an index of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripmart.llm.word_hashes import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE, _WORD = np.uint64(1), np.uint64(64)


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys + np.array([level + 1], dtype=np.uint64) * _STEP) % np.uint64(size)


@dataclass(frozen=True)
class PerfectHash:
    words: np.ndarray
    before: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The index of distinct unsigned 64-bit ``keys``."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys must be distinct")
        levels, sizes = [], []
        while len(keys):
            size = -(-max(len(keys) * 3 // 2, 1) // 64) * 64
            places = _bits(keys, len(sizes), size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[places.astype(np.int64)]]
        words = np.concatenate(levels) if levels else np.zeros(0, dtype="<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(words, np.cumsum(counts) - counts, np.array(sizes, dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was never indexed gets -1 or any slot."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        todo, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = _bits(keys[todo], level, size)
            at = base + (places // _WORD).astype(np.int64)
            bit = places % _WORD
            hit = (self.words[at] >> bit) & _ONE == _ONE
            lower = np.bitwise_count(self.words[at] & ((_ONE << bit) - _ONE)).astype(np.int64)
            slots[todo[hit]] = (self.before[at] + lower)[hit]
            todo, base = todo[~hit], base + size // 64
        return slots
