"""Class-factored maximum-entropy model of the next token, with hashed features.

The most frequent words fall into ``CLASSES - 1`` classes of ``MEMBERS`` words by rank; the last
class holds all other words.  Given what stands before a token, one softmax yields its class and
another the word within the class.  In the last class a softmax over all words would cost too much,
so a word is found by halving the class: each bit of its hash is one decision between two halves.
All add up weights of three features: the word before, the word before that one with the place
between them skipped, and both together.  A feature's weights stand in the column its hash picks,
and several features may share one.  Weights start at 0, where the model equals the frequencies of
classes, halves and words.

Weights are kept column by column of ``COLUMNS``, and blocks of tokens run over them one output at
a time, so a task needs memory for one block whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfspark.llm.text_arrays import Chunk, mix, words

CLASSES, MEMBERS = 16, 64
COLUMNS = 1 << 15
#: Rows of ``COLUMNS`` weights that the decisions between halves share.
HALVING = 32
#: How many rows of weights share one row of corrections.
SHARING = (CLASSES, MEMBERS, *[1] * HALVING)
#: Tokens learned from at once, and blocks whose gradients are added up before weights change.
BLOCK, BLOCKS_PER_STEP = 1 << 14, 4
#: Tokens scored at once; their odds fit into a core's cache.
SCORED_BLOCK = 1 << 13
RATE = 0.3

#: Stands for the end of a text among word hashes.
END = np.uint64(0x9D39247E33776D41)

_FEATURES = 3
_SEEDS = [np.uint64(s) for s in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xA0761D6478BD642F)]


class Tokens(NamedTuple):
    """Hashes of the tokens of some texts, the text of each, and the hashes of its features."""

    hash: np.ndarray
    row: np.ndarray
    features: np.ndarray


def tokens(chunk: Chunk) -> Tokens:
    """The words of every text, A-Z in lower case, and one end after them."""
    found = words(chunk, lower=True)
    n = np.diff(found.first)
    row = np.repeat(np.arange(len(n)), n + 1)
    out = np.full(len(row), END, np.uint64)
    out[np.arange(len(found.hash)) + found.row()] = found.hash
    before = [np.zeros(len(out), np.uint64) for _ in range(2)]
    for back, values in enumerate(before, 1):
        values[back:] = np.where(row[back:] == row[:-back], out[:-back], np.uint64(0))
    one, two = before
    features = np.stack([mix(one * _SEEDS[0] + np.uint64(1)), mix(two * _SEEDS[1] + np.uint64(2)),
                         mix((one * _SEEDS[0] ^ two) * _SEEDS[2] + np.uint64(3))])
    return Tokens(out, row, features)


class Places:
    """Finds hashes among sorted distinct ones, starting from the place where their first bits begin."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = len(keys).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every hash, and whether it is there at all."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        last = len(self.keys) - 1
        at = np.minimum(self.first.take((hashes >> self.shift).astype(np.int64)), last)
        later = np.flatnonzero((self.keys.take(at) < hashes) & (at < last))
        while len(later):
            at[later] += 1
            place = at[later]
            later = later[(self.keys.take(place) < hashes[later]) & (place < last)]
        return at, self.keys.take(at) == hashes


def _zeros(weights: np.ndarray) -> np.ndarray:
    """Room for the gradient of ``weights``.

    ``zeros_like`` would take over the type object of weights that were sent to this process.  It equals
    float32 but is another object, and with it ``ufunc.at`` converts every value, at many times the cost.
    """
    return np.zeros(weights.shape, np.float32)


class _Layer:
    """Weights of one softmax: ``weights[k, c]`` adds to output ``k`` where column ``c`` is on."""

    def __init__(self, weights: np.ndarray, seen: np.ndarray):
        self.weights, self.seen = weights, seen
        self.gradient = _zeros(weights)

    def _odds(self, columns: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Per output (rows) and token, log odds against the likeliest output."""
        x = np.empty((len(self.weights), columns.shape[1]), np.float32)
        part = np.empty(columns.shape[1], np.float32)
        for values, weights, first in zip(x, self.weights, start):
            values[:] = first
            for column in columns:
                values += weights.take(column, out=part, mode="clip")
        x -= x.max(0)
        return x

    def log_probability(self, columns: np.ndarray, start: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Per token, the logarithm of the probability of its output ``target``."""
        x = self._odds(columns, start)
        found = x[target, np.arange(len(target))]
        return found - np.log(np.exp(x, out=x).sum(0))

    def add_gradient(self, columns: np.ndarray, start: np.ndarray, target: np.ndarray) -> None:
        wrong = self._odds(columns, start)
        np.exp(wrong, out=wrong)
        wrong /= wrong.sum(0)
        wrong[target, np.arange(len(target))] -= 1
        for gradient, values in zip(self.gradient, wrong):
            for column in columns:
                np.subtract.at(gradient, column, values)

    def step(self) -> None:
        """Adagrad with one rate per column."""
        self.seen += np.einsum("kc,kc->c", self.gradient, self.gradient) / len(self.gradient)
        self.gradient *= RATE / np.sqrt(1 + self.seen)
        self.weights += self.gradient
        self.gradient[:] = 0


class Halves:
    """Decisions between the halves of a class, one per bit of a word's hash, from the first.

    ``share`` holds how much the words of every group weigh that have their first bits in common.
    """

    def __init__(self, share: np.ndarray, weights: np.ndarray, seen: np.ndarray):
        self.bits = len(share).bit_length() - 1
        self.weights, self.seen = weights.reshape(-1), seen.reshape(-1)
        self.gradient = _zeros(self.weights)
        self.shift = np.uint32(33 - len(self.weights).bit_length())
        #: Per number of bits known, log odds that the next one is set, for every group so far.
        self.odds = []
        while len(share) > 1:
            with np.errstate(divide="ignore", invalid="ignore"):
                odds = np.log(share[1::2]) - np.log(share[::2])
            self.odds.insert(0, np.nan_to_num(odds, nan=0).clip(-30, 30).astype(np.float32))
            share = share[::2] + share[1::2]
        #: Logarithm of every group's share without context.
        self.start = np.zeros(1)
        for odds in self.odds:
            self.start = np.repeat(self.start, 2) - np.logaddexp(0, np.stack([odds, -odds], 1).reshape(-1))

    def _decisions(self, hashes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group of every token; per decision and token, the columns, whether the bit is set (1 or -1), and how unlikely that was."""
        group = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        features = (features >> np.uint64(32)).astype(np.uint32, order="C")
        columns = np.empty((self.bits, *features.shape), np.int64)
        sign, against = (np.empty((self.bits, len(group)), np.float32) for _ in range(2))
        for k, odds in enumerate(self.odds):
            node = group >> (self.bits - k)
            places = (features ^ (node + (1 << k)).astype(np.uint32) * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
            columns[k] = places >> self.shift
            sign[k] = (group >> (self.bits - 1 - k) & 1) * 2 - 1
            against[k] = odds.take(node)
            for column in columns[k]:
                against[k] += self.weights.take(column)
        against = np.exp(np.minimum(-sign * against, 80))
        return group, columns, sign, against

    def gain(self, found: Tokens, at: np.ndarray) -> np.ndarray:
        """How much context adds to the logarithm of the probabilities of the tokens ``at`` these places."""
        out = np.empty(len(at))
        for a in range(0, len(at), SCORED_BLOCK):
            some = at[a:a + SCORED_BLOCK]
            group, _, _, against = self._decisions(found.hash[some], found.features[:, some])
            out[a:a + SCORED_BLOCK] = -np.log1p(against).sum(0, dtype=np.float64) - self.start[group]
        return out

    def add_gradient(self, hashes: np.ndarray, features: np.ndarray) -> None:
        _, columns, sign, against = self._decisions(hashes, features)
        wrong = sign * (against / (1 + against))
        for feature in range(len(features)):
            np.add.at(self.gradient, columns[:, feature].reshape(-1), wrong.reshape(-1))

    def step(self) -> None:
        """Adagrad with one rate per weight."""
        self.seen += np.square(self.gradient)
        self.weights += RATE * self.gradient / np.sqrt(1 + self.seen)
        self.gradient[:] = 0


class Maxent:
    """The model for ``head``, the hashes of the most frequent words, ``counts`` of them, and ``rest``, that of all others.

    ``share`` divides what others there are into a power of two of groups, by the first bits of their hashes.
    """

    def __init__(self, head: np.ndarray, counts: np.ndarray, rest: int, share: np.ndarray = np.ones(1)):
        self.rest, self.share = rest, share
        order = np.argsort(head)
        self.head, self.rank = Places(head[order]), order
        table = np.zeros((CLASSES - 1) * MEMBERS)
        table[:len(counts)] = counts
        table = table.reshape(CLASSES - 1, MEMBERS)
        with np.errstate(divide="ignore"):
            self.in_class = np.maximum(np.log(table.T), -30).astype(np.float32)
            per_class = np.append(table.sum(1), rest)
            self.of_class = np.maximum(np.log(per_class), -30).astype(np.float32)
        self.weights = np.zeros((sum(SHARING), COLUMNS), np.float32)
        self.seen = np.zeros((len(SHARING), COLUMNS), np.float32)

    def _layers(self) -> tuple[_Layer, _Layer]:
        return (_Layer(self.weights[:CLASSES], self.seen[0]), _Layer(self.weights[CLASSES:CLASSES + MEMBERS], self.seen[1]))

    def halves(self) -> Halves:
        """The decisions within the last class, on the weights of this model."""
        return Halves(self.share, self.weights[CLASSES + MEMBERS:], self.seen[2:])

    def _targets(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and place in it of every token."""
        rank = np.full(len(hashes), (CLASSES - 1) * MEMBERS)
        at, found = self.head.find(hashes)
        rank[found] = self.rank[at[found]]
        return rank // MEMBERS, rank % MEMBERS

    def _blocks(self, found: Tokens, size: int) -> Iterator[tuple]:
        for a in range(0, len(found.hash), size):
            features = found.features[:, a:a + size]
            of, member = self._targets(found.hash[a:a + size])
            common = np.flatnonzero(of < CLASSES - 1)
            inner = mix(features[:, common] + of[common].astype(np.uint64) * _SEEDS[0])
            yield (slice(a, a + size), of, member[common], common, (features % np.uint64(COLUMNS)).astype(np.int64),
                   (inner % np.uint64(COLUMNS)).astype(np.int64), self.in_class[:, of[common]])

    def train(self, texts: Iterator[Tokens]) -> None:
        """One pass over ``texts``, changing weights as it goes."""
        layers, halves = self._layers(), self.halves()
        waiting = 0
        for found in texts:
            for place, of, member, _, columns, inner_columns, start in self._blocks(found, BLOCK):
                layers[0].add_gradient(columns, self.of_class, of)
                layers[1].add_gradient(inner_columns, start, member)
                others = place.start + np.flatnonzero(of == CLASSES - 1)
                halves.add_gradient(found.hash[others], found.features[:, others])
                waiting += 1
                if waiting == BLOCKS_PER_STEP:
                    waiting = 0
                    for layer in (*layers, halves):
                        layer.step()
        for layer in (*layers, halves):
            layer.step()

    def log_probabilities(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithm of every token's probability, for words outside ``head`` that of their class; and which those are."""
        layers = self._layers()
        out = np.empty(len(found.hash))
        rest = np.ones(len(out), bool)
        for place, of, member, common, columns, inner_columns, start in self._blocks(found, SCORED_BLOCK):
            values = layers[0].log_probability(columns, self.of_class, of).astype(np.float64)
            values[common] += layers[1].log_probability(inner_columns, start, member)
            out[place] = values
            rest[place][common] = False
        return out, rest
