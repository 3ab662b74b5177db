"""Counting pairs of ids by tiles of a table of all pairs.

Ids are frequency ranks, so most occurrences fall on few tiles near the corner. A tile
with many of them is counted by direct addresses in a dense array; the occurrences on all
other tiles are sorted and counted by runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A tile spans this many bits of each id.
TILE_BITS = 10
#: A tile is counted densely when it has one occurrence for every so many cells.
CELLS_A_PAIR = 8
#: Pairs gathered before they are counted.
PAIRS_AT_ONCE = 2_000_000

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def _dense(tile: int, across: int, left: np.ndarray, right: np.ndarray) -> Counts:
    side = 1 << TILE_BITS
    cells = np.bincount((left % side) * side + right % side, minlength=side * side)
    found = np.flatnonzero(cells)
    return tile // across * side + found // side, tile % across * side + found % side, cells[found]


def _sorted(left: np.ndarray, right: np.ndarray) -> Counts:
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
    return left[starts], right[starts], np.diff(np.append(starts, len(left)))


def count_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[Counts]:
    """Distinct pairs with their counts, each pair once. Negative ids are not ranks and never dense."""
    if len(left) == 0:
        return
    across = (int(right.max(initial=0)) >> TILE_BITS) + 1
    tile = np.where((left >= 0) & (right >= 0), (left >> TILE_BITS) * across + (right >> TILE_BITS), -1)
    tiles, sizes = np.unique(tile, return_counts=True)
    dense = tiles[(tiles >= 0) & (sizes * CELLS_A_PAIR >= 1 << 2 * TILE_BITS)]
    rest = np.ones(len(left), dtype=bool)
    for number in dense.tolist():
        here = tile == number
        rest &= ~here
        yield _dense(number, across, left[here], right[here])
    if rest.any():
        yield _sorted(left[rest], right[rest])


class PairCounter:
    """Gathers pairs of a stream and counts them a few million at a time."""

    def __init__(self) -> None:
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[Counts]:
        self._waiting.append((left, right))
        self._size += len(left)
        if self._size >= PAIRS_AT_ONCE:
            yield from self.rest()

    def rest(self) -> Iterator[Counts]:
        if self._waiting:
            left, right = (np.concatenate(side) for side in zip(*self._waiting, strict=True))
            self._waiting, self._size = [], 0
            yield from count_pairs(left, right)
