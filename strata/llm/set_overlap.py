"""Links between the sets of one group, found without comparing all pairs.

``connected_rows`` compares each row with those not yet connected to
anything, so a group of copies costs one comparison a row. ``Overlaps``
counts the common elements of one set with many others at once: elements
that many sets hold are bits of a row, the others are looked up by their
holders, and elements of a single set are ignored. Its memory stays within a
few times the sets' own, however they overlap.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# An element is a bit of every row once this share of the sets holds it.
BIT_SHARE = 64


def connected_rows(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all alike rows of 0 to ``count``. ``alike(i, rest)``
    gives the places in ``rest`` of the rows that row ``i`` links with."""
    links, rest = [], np.arange(count)
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            i = frontier.pop()
            near = alike(i, rest)
            links += [(i, j) for j in rest[near]]
            frontier += list(rest[near])
            rest = np.delete(rest, near)
    return links


class Overlaps:
    """Sizes of the intersections of ``sets``, arrays of distinct numbers."""

    def __init__(self, sets: list[np.ndarray]):
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, column, held = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]), return_inverse=True, return_counts=True)
        common = (held > 1) & (held * BIT_SHARE >= len(sets))
        place = np.cumsum(common) - 1
        words = int(common.sum()) // 64 + 1
        bit = common[column]
        at, values = rows[bit] * words + (place[column[bit]] >> 6), np.uint64(1) << (place[column[bit]] & 63).astype(np.uint64)
        order = np.argsort(at, kind="stable")
        at, values = at[order], values[order]
        self.bits = np.zeros(len(sets) * words, np.uint64)
        if len(at):
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            self.bits[at[first]] = np.bitwise_or.reduceat(values, first)
        self.bits = self.bits.reshape(len(sets), words)

        rare = ~bit & (held[column] > 1)
        self.row_ends = np.searchsorted(rows[rare], np.arange(len(sets) + 1))
        self.columns = column[rare]
        by_column = np.argsort(self.columns, kind="stable")
        self.holders = rows[rare][by_column]
        self.column_ends = np.searchsorted(self.columns[by_column], np.arange(len(held) + 1))

    def of(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many elements set ``i`` has in common with each of ``others``."""
        common = np.bitwise_count(self.bits[others] & self.bits[i]).sum(1, dtype=np.int64)
        own = self.columns[self.row_ends[i]:self.row_ends[i + 1]]
        if len(own):
            lists = [self.holders[lo:hi] for lo, hi in zip(self.column_ends[own], self.column_ends[own + 1], strict=True)]
            common += np.bincount(np.concatenate(lists), minlength=len(self.bits))[others]
        return common
