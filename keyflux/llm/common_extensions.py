"""How far do two places of a word sequence agree?  Answered by a difference cover, not by a full suffix array.

Only suffixes that start at a place from the cover (6 of every 31) are sorted.
For any two places, fewer than 31 steps lead both to cover places at once: these
few words are compared one by one, the rest is the smallest common prefix between
two neighbours in the sorted list, which a sparse table gives at once.  All work
is on whole arrays of questions.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # every difference modulo 31 occurs between two of these


def _shared_steps() -> np.ndarray:
    """By two residues: the least number of steps after which both places are in the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    ahead = np.lib.stride_tricks.sliding_window_view(inside, PERIOD)[:PERIOD]
    return (ahead[:, None] & ahead[None, :]).argmax(axis=2)


STEPS = _shared_steps()
CLASS = np.searchsorted(COVER, np.arange(PERIOD))  # row of a cover residue in the tables below


class CommonExtensions:
    """Common extensions to the right in ``words``: non-negative int32, with a word at the end that occurs nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        self.columns = len(words) // PERIOD + 1
        self.words = np.concatenate([words, np.full(3 * PERIOD, -1, np.int32)]).astype(np.int32)
        starts = (COVER[:, None] + PERIOD * np.arange(self.columns)).ravel()
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, PERIOD)[starts])
        order = np.argsort(blocks.view(f"S{4 * PERIOD}").ravel(), kind="stable")
        levels = [self._names(order, (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1))]
        while levels[-1].max() + 1 < len(starts) and 1 << (len(levels) - 1) < self.columns:
            pairs = levels[-1] * np.int64(len(starts) + 1) + self._later(levels[-1], 1 << (len(levels) - 1)) + 1
            order = np.argsort(pairs, kind="stable")
            levels.append(self._names(order, np.diff(pairs[order]) != 0))
        self.place = np.empty(len(starts), np.int32)
        self.place[order] = np.arange(len(starts), dtype=np.int32)
        self.least = self._sparse_table(self._neighbours(order, levels, blocks))

    @staticmethod
    def _names(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """Ranks in which only equal places share a number."""
        names = np.zeros(len(order), np.int64)
        names[order[1:]] = np.cumsum(differs)
        return names

    def _later(self, names: np.ndarray, blocks: int) -> np.ndarray:
        """Each place's name ``blocks`` blocks further on, -1 beyond the end."""
        rows = np.full((len(COVER), self.columns), -1, np.int64)
        rows[:, : self.columns - blocks] = names.reshape(rows.shape)[:, blocks:]
        return rows.ravel()

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
        """Common prefix of each sorted suffix and the next, in words."""
        a, b = order[:-1].copy(), order[1:].copy()
        column_a, column_b, common = a % self.columns, b % self.columns, np.zeros(len(a), np.int32)
        for level in range(len(levels) - 1, -1, -1):
            step = 1 << level
            equal = (np.maximum(column_a, column_b) + step < self.columns) & (levels[level][a] == levels[level][b])
            for at in (a, b, column_a, column_b):
                at[equal] += step
            common[equal] += step * PERIOD
        differ = blocks[a] != blocks[b]
        return common + np.where(differ.any(axis=1), differ.argmax(axis=1), PERIOD).astype(np.int32)

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def _sorted_place(self, at: np.ndarray) -> np.ndarray:
        return self.place[CLASS[at % PERIOD] * self.columns + at // PERIOD]

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that are equal from ``a`` and ``b`` on, for arrays of different places."""
        common = STEPS[a % PERIOD, b % PERIOD]
        left = np.arange(len(a))
        for step in range(PERIOD):
            left = left[common[left] > step]
            if not len(left):
                break
            differs = self.words[a[left] + step] != self.words[b[left] + step]
            common[left[differs]] = step
        rest = np.flatnonzero(self.words[a + common] == self.words[b + common])  # these reached the cover
        if len(rest):
            ends = np.sort([self._sorted_place((a + common)[rest]), self._sorted_place((b + common)[rest])], axis=0)
            level = np.frexp(ends[1] - ends[0])[1] - 1
            for k in np.unique(level):
                at = level == k
                row = self.least[k]
                common[rest[at]] += np.minimum(row[ends[0][at]], row[ends[1][at] - (1 << k)])
        return common
