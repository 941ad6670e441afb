"""Exact search for the largest inner products, in a ball tree over sparse vectors of whole numbers.

A node holds rows that lie in a ball around their mean.  The inner product of a query with any of
them is at most that with the mean, plus the ball's radius times the length of the query in the
terms that the rows have at all.  Subtrees are visited in the order of this bound until none can
reach the query's worst kept row.  Bounds are computed in floating point and widened by more than
its rounding can amount to; the rows of a leaf are scored in whole numbers.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

#: Rows of one leaf.
LEAF_ROWS = 32
#: Relative error that bounds allow for.
_SLACK = 1e-9


class Sparse(NamedTuple):
    """Rows of whole numbers: row ``i`` has ``value`` at ``term`` in ``first[i]:first[i + 1]``, at least one each."""

    term: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def rows(self, mask: np.ndarray) -> Sparse:
        size = np.diff(self.first)
        entries = np.repeat(mask, size)
        return Sparse(self.term[entries], self.value[entries], np.append(0, np.cumsum(size[mask])))

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum of ``entries`` (one per value) in each row."""
        return np.add.reduceat(entries, self.first[:-1])


class _Leaf(NamedTuple):
    names: np.ndarray
    rows: Sparse


class BallTree:
    """Tree over ``rows`` named by ``names``, for queries that weigh term ``t`` with ``weight[t]`` wherever they have it.

    ``queries`` has the terms of each query (its values are not used).
    """

    def __init__(self, rows: Sparse, names: np.ndarray, weight: np.ndarray, queries: Sparse):
        self.weight, self.queries = weight, queries
        self._root = np.sqrt(weight.astype(np.float64))
        self._asked = self._root[queries.term]
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | _Leaf] = []
        self._grow(rows, names)

    def _grow(self, rows: Sparse, names: np.ndarray) -> int:
        """Add the node of ``rows`` and all below it; its number."""
        n = len(names)
        place = rows.value * self._root[rows.term]
        centre = np.bincount(rows.term, place, len(self.weight)) / n
        norm = rows.sums(place * place)
        own = float(centre @ centre)
        away = norm - 2 * rows.sums(place * centre[rows.term]) + own
        radius = np.sqrt(max(float(away.max()), 0.0) + _SLACK * (float(norm.max()) + own))
        present = np.where(centre[self.queries.term] > 0, self._asked, 0.0)
        bound = self.queries.sums(self._asked * centre[self.queries.term]) + radius * np.sqrt(self.queries.sums(present * present))
        node = len(self.bounds)
        self.bounds.append(bound * (1 + _SLACK) + 1)
        self.children.append(_Leaf(names, rows))
        if n > LEAF_ROWS:
            # Cut between the two ends of the ball: the row farthest from the centre, and the one farthest from that.
            one = self._dense(rows, place, int(away.argmax()))
            other = self._dense(rows, place, int((norm - 2 * rows.sums(place * one[rows.term])).argmax()))
            side = np.zeros(n, bool)
            side[np.argpartition(rows.sums(place * (one - other)[rows.term]), n // 2)[n // 2:]] = True
            self.children[node] = (self._grow(rows.rows(side), names[side]), self._grow(rows.rows(~side), names[~side]))
        return node

    def _dense(self, rows: Sparse, place: np.ndarray, i: int) -> np.ndarray:
        out = np.zeros(len(self.weight))
        out[rows.term[rows.first[i]:rows.first[i + 1]]] = place[rows.first[i]:rows.first[i + 1]]
        return out

    def search(self, best: list[Best]) -> int:
        """Offer every row that may be among the best of each query; how many rows were scored."""
        asked = np.zeros(len(self.weight), np.int64)
        bounds = np.array(self.bounds)
        scored = 0
        for q, kept in enumerate(best):
            terms = self.queries.term[self.queries.first[q]:self.queries.first[q + 1]]
            asked[terms] = self.weight[terms]
            bound = bounds[:, q].tolist()
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= kept.least:
                node = self.children[heapq.heappop(waiting)[1]]
                if isinstance(node, _Leaf):
                    kept.offer(node.rows.sums(asked[node.rows.term] * node.rows.value), node.names)
                    scored += len(node.names)
                else:
                    for child in node:
                        heapq.heappush(waiting, (-bound[child], child))
            asked[terms] = 0
        return scored


class Best:
    """The ``k`` rows with the highest scores above 0; equal scores by the smaller name."""

    def __init__(self, k: int):
        self.k = k
        self.least = 1
        self.scores = np.zeros(0, np.int64)
        self.names = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, names: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, names = np.append(self.scores, scores[good]), np.append(self.names, names[good])
        order = np.lexsort((names, -scores))[:self.k]
        self.scores, self.names = scores[order], names[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])
