"""Quality scores of documents by a factorisation machine.

Features of a text are its words, hashed into ``WORD_FEATURES`` places and weighted by
frequency, and statistics of its structure: lengths, character classes, repetition and
lines.  Each feature has a weight and a short vector; the score adds, over all pairs of
features, the product of their values and of their vectors.  That sum equals half the
difference between the square of the sum and the sum of the squares, so a text is scored in
time linear in its words.

The model is trained on at most ``MAX_TRAINING_DOCUMENTS`` labelled documents, those with
the smallest hashes of their ids, and then scores every document.  It sees neither doc_id
nor language nor source.  Null texts count as empty and are scored too, rows without a
doc_id are left out, rows without a label are not trained on, and without any labels every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.text_arrays import Chunk, chunks, doc_texts, ngrams, words

WORD_FEATURES = 1 << 13
FACTORS = 6
MAX_TRAINING_DOCUMENTS = 6000
PASSES, BATCH, RATE, DECAY = 12, 64, 0.02, 1e-4

_CLASSES = np.zeros((8, 256), bool)
_CLASSES[0, 65:91] = True                                    # capitals
_CLASSES[1, 97:123] = True                                   # small letters
_CLASSES[2, 48:58] = True                                    # digits
_CLASSES[3, 128:] = True                                     # beyond ASCII
_CLASSES[4, [33, 44, 46, 58, 59, 63]] = True                 # sentence marks
_CLASSES[5, [35, 36, 37, 38, 42, 60, 62, 64, 94, 95, 126]] = True  # symbols
_CLASSES[6, [47, 92, 123, 124, 125]] = True                  # separators
_CLASSES[7, 10] = True                                       # line breaks
_STATISTICS = len(_CLASSES) + 7


class Features(NamedTuple):
    """Sparse features of some texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    place: np.ndarray
    value: np.ndarray


def _distinct_share(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Distinct among all hashes of each text; 1 without any."""
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    n = np.bincount(row, minlength=rows)
    return np.where(n > 0, np.bincount(row[order], new, rows) / np.maximum(n, 1), 1.0)


def features(chunk: Chunk) -> Features:
    n = len(chunk.offsets) - 1
    found = words(chunk, lower=True)
    row, count, size = found.row(), np.diff(found.first), np.diff(chunk.offsets)
    stats = np.zeros((n, _STATISTICS))
    for j, table in enumerate(_CLASSES):
        sums = np.concatenate(([0], np.cumsum(table[chunk.data])))
        stats[:, j] = np.diff(sums[chunk.offsets]) / np.maximum(size, 1)
    triples = ngrams(found.hash, 3)
    inside = row[:len(triples)] == row[2:]
    letters = np.bincount(row, found.end - found.start, n)
    stats[:, 8] = np.log1p(size) / 10
    stats[:, 9] = np.log1p(count) / 10
    stats[:, 10] = np.minimum(letters / np.maximum(count, 1), 20) / 20
    stats[:, 11] = _distinct_share(found.hash, row, n)
    stats[:, 12] = _distinct_share(triples[inside], row[:len(triples)][inside], n)
    stats[:, 13] = np.bincount(row, found.end - found.start > 12, n) / np.maximum(count, 1)
    stats[:, 14] = 1.0

    pairs, times = np.unique(row * WORD_FEATURES + (found.hash % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    word_row = pairs // WORD_FEATURES
    norm = np.sqrt(np.bincount(word_row, times.astype(float) ** 2, n))
    owner = np.concatenate((np.repeat(np.arange(n), _STATISTICS), word_row))
    place = np.concatenate((np.tile(np.arange(_STATISTICS), n), pairs % WORD_FEATURES + _STATISTICS))
    value = np.concatenate((stats.reshape(-1), times / norm[word_row]))
    order = np.argsort(owner, kind="stable")
    return Features(np.searchsorted(owner[order], np.arange(n + 1)), place[order], value[order])


class Model(NamedTuple):
    weight: np.ndarray
    vectors: np.ndarray

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-self.parts(x)[0]))

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The value before the logistic function, and each text's sum of weighted vectors."""
        scaled = self.vectors[x.place] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.first[:-1])  # every text has its statistics, so none is empty
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), x.first[:-1])
        linear = np.add.reduceat(self.weight[x.place] * x.value, x.first[:-1])
        return np.clip(linear + ((sums ** 2).sum(axis=1) - squares) / 2, -30, 30), sums


def train(x: Features, labels: np.ndarray, seed: int = 1) -> Model:
    """Logistic loss, adaptive step sizes; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    n = WORD_FEATURES + _STATISTICS
    model = Model(np.zeros(n), rng.normal(0, 0.05, (n, FACTORS)) * bool(len(labels)))
    seen = Model(np.full(n, 1e-3), np.full((n, FACTORS), 1e-3))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    for _ in range(PASSES):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            size = x.first[rows + 1] - x.first[rows]
            first = np.concatenate(([0], np.cumsum(size)))
            take = np.repeat(x.first[rows] - first[:-1], size) + np.arange(first[-1])
            part = Features(first, x.place[take], x.value[take])
            value, sums = model.parts(part)
            wrong = 1 / (1 + np.exp(-value)) - labels[rows]
            wrong *= np.where(labels[rows] > 0, 0.5 / share, 0.5 / (1 - share)) / len(rows)
            pull = np.repeat(wrong, size) * part.value
            places, inverse = np.unique(part.place, return_inverse=True)
            own = model.vectors[part.place] * part.value[:, None]
            toward = pull[:, None] * (np.repeat(sums, size, axis=0) - own)
            for kept, total, step in ((model.weight, seen.weight, np.bincount(inverse, pull)),
                                      (model.vectors, seen.vectors, np.stack([np.bincount(inverse, toward[:, f]) for f in range(FACTORS)], 1))):
                step = step + DECAY * kept[places]
                total[places] += step ** 2
                kept[places] -= 5 * RATE * step / np.sqrt(total[places])
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            x = features(chunk)
            first = x.first.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(chunk.first, len(first) - 1), pa.ListArray.from_arrays(first, x.place.astype(np.int32)),
                 pa.ListArray.from_arrays(first, x.value.astype(np.float32))], names=["quality", "place", "value"])


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on the labelled documents (doc_id, quality), MAX_TRAINING_DOCUMENTS at most."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_TRAINING_DOCUMENTS))
    rows = (doc_texts(documents).join(chosen, "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(_feature_rows, "quality int, place array<int>, value array<float>").toArrow().combine_chunks())
    place, value = rows.column("place").combine_chunks(), rows.column("value").combine_chunks()
    if not len(place):
        return train(Features(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0)), np.zeros(0))
    size = np.diff(place.offsets.to_numpy())
    x = Features(np.concatenate(([0], np.cumsum(size))), place.flatten().to_numpy(), value.flatten().to_numpy().astype(float))
    return train(x, rows.column("quality").to_numpy().astype(float))


def quality_scores(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id and score (0 to 1, higher: label 1 is likelier)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = model.score(features(chunk))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(chunk.first, len(found)), pa.array(found)],
                                                 names=["doc_id", "score"])
    return doc_texts(documents).mapInArrow(score, "doc_id long, score double")
