"""FM-index over the words of one shard, and the phrases it holds.

The sequence of word ids, with a 0 before every piece, is kept as its Burrows-Wheeler
transform: the word before each suffix, in the order of the suffixes.  A phrase is an
interval of that order.  Only phrases of up to ``DEPTH`` words are asked for, so suffixes are
ordered by their first DEPTH words; intervals and their sizes are the same as in a full order.

All phrases of a length are extended together.  To the left, the phrase ``w P`` is found by
following the occurrences of ``w`` in the transform from the interval of ``P``.  To the right,
the interval of ``P w`` is the part of the interval of ``P`` in which ``w`` comes next.  So each
new phrase is known both as a left extension and as a right one, and it is made only where the
phrases it extends are wanted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5


def _ranks(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pairs (high, low), and the rank of each pair among the distinct ones."""
    key = high.astype(np.int64) << 32 | low
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(len(key), np.int32)
    rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
    return order, rank


def _ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` places further on, from the start again at the end."""
    return np.roll(values, -n)


def transform(sequence: np.ndarray) -> np.ndarray:
    """The word before each suffix of ``sequence`` (which is read as a ring), in suffix order."""
    _, two = _ranks(sequence, _ahead(sequence, 1))
    _, four = _ranks(two, _ahead(two, 2))
    order, _ = _ranks(four, _ahead(sequence, 4))
    return sequence[order - 1]


class Phrases(NamedTuple):
    """Phrases of one length: their words as ids (one row per place), how often each occurs, and their intervals."""

    words: np.ndarray
    count: np.ndarray
    first: np.ndarray


class WordIndex:
    """The index of a transform; 0 stands between pieces and is part of no phrase."""

    def __init__(self, before: np.ndarray):
        #: The suffix after each suffix's first word, for every place of the order.
        self.next = np.argsort(before, kind="stable")
        self.word = before[self.next]

    def single(self, wanted: np.ndarray) -> tuple[Phrases, np.ndarray]:
        """The words whose place in the mask ``wanted`` is set, and every suffix's interval (-1: none)."""
        return self._intervals(wanted[self.word] & (self.word > 0), self.word, 1)

    def longer(self, interval: np.ndarray, length: int) -> tuple[Phrases, np.ndarray]:
        """Phrases of ``length`` words of which both the first and the last ``length - 1`` words are wanted.

        ``interval`` holds the wanted ones: the number of the shorter phrase at each place of the order, or -1.
        """
        after = interval[self.next]
        alive = (after >= 0) & (interval >= 0) & (self.word > 0)
        return self._intervals(alive, after.astype(np.int64) << 32 | self.word, length)

    def _intervals(self, alive: np.ndarray, key: np.ndarray, length: int) -> tuple[Phrases, np.ndarray]:
        at = np.flatnonzero(alive)
        begins = np.ones(len(at), bool)
        begins[1:] = key[at[1:]] != key[at[:-1]]
        interval = np.full(len(alive), -1, np.int32)
        interval[at] = np.cumsum(begins) - 1
        first = at[begins]
        count = np.diff(np.flatnonzero(begins), append=len(at))
        words, place = [], first
        for _ in range(length):
            words.append(self.word[place])
            place = self.next[place]
        return Phrases(np.array(words).reshape(length, -1), count, first), interval


def keep(interval: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``interval`` with the phrases outside the mask ``wanted`` taken out."""
    mask = np.append(wanted, False)
    return np.where(mask[interval], interval, np.int32(-1))
