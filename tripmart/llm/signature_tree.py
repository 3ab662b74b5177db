"""A signature tree over token sets, and the join of a tree with itself.

Each set has a bitmap with one bit per hashed token. A node covers up to ``FAN_OUT`` nodes of
the level below and holds the OR of their bitmaps and the range of their set sizes. Two
nodes can be left out together when the bits that they share, plus the tokens that may
hide behind shared bits, are too few for any two of their sets to be similar enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN_OUT = 8
#: Node pairs compared at once; bounds the memory of the traversal.
_CHUNK = 1 << 21


@dataclass(frozen=True)
class Level:
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    #: Tokens of a set beyond its number of set bits; the largest below the node.
    hidden: np.ndarray

    def above(self) -> Level:
        starts = np.arange(0, len(self.bits), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bits, starts, axis=0),
            np.minimum.reduceat(self.least, starts),
            np.maximum.reduceat(self.most, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def may_link(self, p: np.ndarray, q: np.ndarray, percent: int) -> np.ndarray:
        """Whether the largest overlap possible below ``p`` and ``q`` reaches the smallest needed."""
        needed = percent * (self.least[p] + self.least[q])
        possible = np.minimum(self.most[p], self.most[q])
        keep = possible * (100 + percent) >= needed
        p, q = p[keep], q[keep]
        step = max(1, _CHUNK // self.bits.shape[1])
        shared = np.zeros(len(p), dtype=np.int64)
        for k in range(0, len(p), step):
            both = self.bits[p[k : k + step]] & self.bits[q[k : k + step]]
            shared[k : k + step] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        shared += np.minimum(self.hidden[p], self.hidden[q])
        keep[keep] = np.minimum(shared, possible[keep]) * (100 + percent) >= needed[keep]
        return keep


def _leaves(tokens: np.ndarray, sizes: np.ndarray) -> Level:
    wanted = 16 * int(sizes.max())
    width = 1 << min(max(wanted - 1, 255).bit_length(), 17)
    while width > 256 and len(sizes) * width // 8 > 128_000_000:
        width //= 2
    bits = np.zeros((len(sizes), width // 64), dtype=np.uint64)
    row, place = np.repeat(np.arange(len(sizes)), sizes), (tokens % np.uint64(width)).astype(np.int64)
    np.bitwise_or.at(bits, (row, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    return Level(bits, sizes, sizes, hidden)


def _near_pairs(leaves: Level, percent: int):
    """Pairs ``p < q`` of leaves that no bound rules out, found from the roots down."""
    levels = [leaves]
    while len(levels[-1].bits) > 1:
        levels.append(levels[-1].above())
    todo = [(len(levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while todo:
        height, p, q = todo.pop()
        if height == 0:
            yield p[p < q], q[p < q]
            continue
        below, step = levels[height - 1], 1 << 14
        if len(p) > step:
            todo += [(height, p[k : k + step], q[k : k + step]) for k in range(0, len(p), step)]
            continue
        child = np.arange(FAN_OUT)
        p = np.repeat(p[:, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
        q = np.tile(q[:, None] * FAN_OUT + child, (1, FAN_OUT)).ravel()
        real = (p <= q) & (q < len(below.bits))
        p, q = p[real], q[real]
        keep = below.may_link(p, q, percent)
        todo.append((height - 1, p[keep], q[keep]))


def linking_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``percent`` or more.

    ``sets`` are sorted arrays of distinct 64-bit tokens, none empty. Sets that are already
    connected are not compared again, so a group of near copies yields one link for each
    set and not one for each pair.
    """
    order = sorted(range(len(sets)), key=lambda k: (sets[k][0], len(sets[k])))
    sizes = np.array([len(sets[k]) for k in order], dtype=np.int64)
    tokens = np.concatenate([sets[k] for k in order])
    ends = np.cumsum(sizes)
    numbers = np.unique(tokens, return_inverse=True)[1]
    own = np.zeros(int(numbers.max()) + 1, dtype=bool)
    root = np.arange(len(sets))
    links = []
    for p, q in _near_pairs(_leaves(tokens, sizes), percent):
        by_p = np.argsort(p, kind="stable")
        p, q = p[by_p], q[by_p]
        cuts = [*np.flatnonzero(np.diff(p, prepend=-1)).tolist(), len(p)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            a, others = p[first], q[first:last]
            others = others[root[others] != root[a]]
            if len(others) == 0:
                continue
            own[numbers[ends[a] - sizes[a] : ends[a]]] = True
            n = sizes[others]
            at = np.repeat(ends[others] - np.cumsum(n), n) + np.arange(n.sum())
            common = np.add.reduceat(own[numbers[at]].astype(np.int64), np.cumsum(n) - n)
            own[numbers[ends[a] - sizes[a] : ends[a]]] = False
            for b in others[100 * common >= percent * (sizes[a] + n - common)].tolist():
                if root[b] != root[a]:
                    root[root == root[b]] = root[a]
                    links.append((order[a], order[b]))
    return links
