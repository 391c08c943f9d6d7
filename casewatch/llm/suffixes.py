"""Sorted suffixes of sequences of whole numbers, made with numpy alone."""

from __future__ import annotations

import numpy as np


class Suffixes:
    """The suffix array of ``symbols`` with the ranks that sorting them leaves behind.

    ``order`` lists the suffixes in ascending order and ``places`` says where each one
    stands. ``levels[h]`` numbers the stretches of 2**h symbols: two are equal when their
    numbers are. Only suffixes that still tie are sorted again, so texts without long
    repeats take few steps; memory is 4 bytes a symbol and level.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = np.argsort(symbols, kind="stable")
        ranks = np.full(n + 1, -1, np.int32)
        levels = []
        tied, keys = np.arange(n), symbols[order]
        while True:
            # Suffixes with equal keys share the place of the first of them as their rank.
            new = np.ones(len(tied), bool)
            new[1:] = keys[1:] != keys[:-1]
            ranks[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] if len(tied) else tied
            levels.append(ranks.copy())
            alone = new & np.append(new[1:], True)
            tied = tied[~alone]
            if not len(tied):
                break
            members = order[tied]
            beyond = np.minimum(members + (1 << (len(levels) - 1)), n)
            keys = ranks[members].astype(np.int64) * (n + 1) + ranks[beyond] + 1
            by_key = np.argsort(keys, kind="stable")
            order[tied], keys = members[by_key], keys[by_key]
        self.order, self.places, self.levels = order, ranks[:n], np.stack(levels)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes ``a`` and ``b`` (never the same) share from their start."""
        shared = np.zeros(len(a), np.int64)
        for height in range(len(self.levels) - 1, -1, -1):
            same = self.levels[height][a + shared] == self.levels[height][b + shared]
            shared += same.astype(np.int64) << height
        return shared

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols just before ``a`` and ``b`` are the same, for ``a`` < ``b``."""
        shared = np.zeros(len(a), np.int64)
        for height in range(len(self.levels) - 1, -1, -1):
            at = a - shared - (1 << height)
            same = (at >= 0) & (self.levels[height][at] == self.levels[height][b - shared - (1 << height)])
            shared += same.astype(np.int64) << height
        return shared

    def neighbours(self) -> np.ndarray:
        """The number of symbols that each suffix in order shares with the one before it; -1 for the first."""
        shared = np.full(len(self.order), -1, np.int64)
        near = np.flatnonzero(self.levels[0][self.order[1:]] == self.levels[0][self.order[:-1]]) + 1
        shared[1:] = 0
        shared[near] = self.common(self.order[near - 1], self.order[near])
        return shared


def lower_neighbours(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``at``, the last place before it with a smaller value (or -1), and the
    first place after it with one that is not greater (or the length). Values there are above 0."""
    n = len(values)
    # lowest[h][i] is the lowest of the 2**h values from i; stretches that hold a 0 stop any search.
    lowest = [np.append(values, -1)]
    while lowest[-1].max(initial=0) > 0 and (1 << len(lowest)) <= n:
        step = 1 << (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1], np.append(lowest[-1][step:], np.full(step, -1))))
    before, after = at - 1, at + 1
    for height in range(len(lowest) - 1, -1, -1):
        start = before + 1 - (1 << height)
        before = np.where((start >= 0) & (lowest[height][start] >= values[at]), start - 1, before)
        after = np.where(lowest[height][np.minimum(after, n)] > values[at], after + (1 << height), after)
    return before, after
