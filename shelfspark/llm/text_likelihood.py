"""How likely texts are under a language model learned from a corpus.

Tokens are words, A-Z in lower case, and one end after every text.

1. All training tokens are counted: ``N`` of them, ``V`` distinct ones.
2. A maximum-entropy model (:mod:`shelfspark.llm.maxent`) is trained in rounds.  Every round takes
   other training texts, so that all are used once.  Each task starts from the weights of the
   last round, learns from its own texts, and reports how each column of weights moved; columns
   take the mean move, weighted by how much the tasks had to correct there.  Small partitions share a
   task, since every task's report is as large as the model.
3. Every text is scored in one pass.  Words outside the model's most frequent ones share their class's
   probability in proportion to their count plus one, with one further share for all unknown words,
   and what stands before a word shifts these shares between groups of words with equal first
   ``GROUP_BITS`` bits of their hashes, so probabilities add up to one.  Counts of the most frequent ``HELD_WORDS`` words are at hand in
   each task; the others are joined to the counts of the whole corpus.

The baseline score counts words only: ``log10((count + 1) / (N + V + 1))`` summed over the tokens.

Null texts count as empty (a single end), rows without a doc_id are left out, repeated rows are
learned from and scored each, and other columns are ignored.  Without training texts every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.maxent import CLASSES, COLUMNS, MEMBERS, SHARING, Maxent, Places, Tokens, tokens
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import chunks, doc_texts

ROUNDS = 3
#: Words whose counts every scoring task holds.
HELD_WORDS = 1 << 18
#: Bits of a word's hash that context tells apart; up to about 2 ** GROUP_BITS words most groups hold one or two.
GROUP_BITS = 18
#: Tokens that a task counts before it hands on their sums.
COUNTED_TOKENS = 1 << 20
#: Bytes of text handled at once, since every token takes some hundred bytes then; a longer text is handled whole.
TEXT_BYTES = 1 << 19

#: Tokens that a task learns from, at least, before it reports; a report has the same size after any number of them.
LEARNED_TOKENS = 1 << 20
#: Most reports on equal columns that one task puts together in the end.
_AT_ONCE = 16

#: Columns of weights in one row of a report.
_PART = 1024
_REPORT = "part int, tasks long, moved binary, seen binary"


class Learned(NamedTuple):
    """A trained model with the counts it needs: ``counts`` has key and n per distinct token."""

    maxent: Maxent
    counts: DataFrame
    tokens: int
    distinct: int
    keys: np.ndarray
    held: np.ndarray


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        for chunk in chunks(batch.column("text"), TEXT_BYTES):
            yield tokens(chunk)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0

    def sums() -> pa.RecordBatch:
        keys, count = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], names=["key", "n"])

    for found in _token_batches(batches):
        held.append(found.hash)
        n += len(found.hash)
        if n >= COUNTED_TOKENS:
            yield sums()
            held, n = [], 0
    if held:
        yield sums()


def _training(maxent: Maxent):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = deepcopy(maxent)
        mine.train(_token_batches(batches))
        if (mine.seen > maxent.seen).any():
            parts = range(COLUMNS // _PART)
            yield _reports(parts, [1] * len(parts), mine.weights - maxent.weights, mine.seen - maxent.seen)
    return train


def _reports(parts, tasks, moved: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """One row per part of the columns: how many tasks report, their mean move, and what they had to correct."""
    cells = [[np.ascontiguousarray(part).tobytes() for part in np.split(values, len(parts), axis=1)]
             for values in (moved.astype(np.float16), seen)]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(tasks, pa.int64()),
                                       *(pa.array(c, pa.binary()) for c in cells)], names=[c.split()[0] for c in _REPORT.split(", ")])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of equal parts become one: moves as a mean weighted by corrections, the rest as sums."""
    sums: dict[int, list] = {}
    for batch in batches:
        for part, tasks, moved, seen in zip(*(c.to_pylist() for c in batch.columns)):
            seen = np.frombuffer(seen, np.float32).reshape(-1, _PART)
            weight = np.repeat(seen, SHARING, axis=0)
            moved = np.frombuffer(moved, np.float16).reshape(-1, _PART) * weight
            total = sums.setdefault(part, [0, np.zeros_like(moved), np.zeros_like(seen)])
            total[0] += tasks
            total[1] += moved
            total[2] += seen
    for part, (tasks, moved, seen) in sums.items():
        weight = np.repeat(seen, SHARING, axis=0)
        yield _reports([part], [tasks], np.divide(moved, weight, out=moved, where=weight > 0), seen)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words above the lowest frequency that leaves no more than ``most`` of them."""
    level = F.floor(F.log2("n") * 8)
    least, words = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > most:
            least = row.level + 1
            break
    return counts.where(level >= least)


def _group_shares(counts: DataFrame, head: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Count plus one of all words but ``head``, summed by the first bits of their hashes; ``n`` counts the head."""
    found = counts.groupBy(F.shiftrightunsigned("key", 64 - GROUP_BITS).alias("group")).agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    share = np.zeros(1 << GROUP_BITS, np.int64)
    share[found.column("group").to_numpy()] = found.column("n").to_numpy()
    np.subtract.at(share, (head >> np.uint64(64 - GROUP_BITS)).astype(np.int64), n + 1)
    return share.astype(np.float64)


def learn(training: DataFrame) -> Learned:
    """Count the tokens of ``training`` (doc_id, text) and train the model on all its texts."""
    texts = doc_texts(training)
    counts = staged(texts.mapInArrow(_counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "token_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = _most_frequent(counts, HELD_WORDS).toArrow()
    keys, n = held.column("key").to_numpy().view(np.uint64), held.column("n").to_numpy()
    order = np.lexsort((keys, -n))
    keys, n = keys[order], n[order]
    head = (CLASSES - 1) * MEMBERS
    # All other words weigh their count plus one, and one more stands for unknown words.
    rest = int(total - n[:head].sum() + distinct - len(n[:head]) + 1)
    maxent = Maxent(keys[:head], n[:head], rest, _group_shares(counts, keys[:head], n[:head]))
    tasks = max(1, total // (ROUNDS * LEARNED_TOKENS))
    for r in range(ROUNDS if total else 0):
        part = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == r)
        reports = part.coalesce(tasks).mapInArrow(_training(maxent), _REPORT)
        if tasks > _AT_ONCE:
            reports = reports.withColumn("spread", F.spark_partition_id() % _AT_ONCE)
            reports = reports.repartition("part", "spread").drop("spread").mapInArrow(_together, _REPORT)
        for row in staged(reports.repartition("part").mapInArrow(_together, _REPORT), "model_moves").toLocalIterator():
            columns = slice(row.part * _PART, (row.part + 1) * _PART)
            maxent.weights[:, columns] += np.frombuffer(row.moved, np.float16).reshape(-1, _PART)
            maxent.seen[:, columns] += np.frombuffer(row.seen, np.float32).reshape(-1, _PART) / row.tasks
    order = np.argsort(keys)
    return Learned(maxent, counts, int(total), int(distinct), keys[order], n[order])


def _scored(maxent: Maxent, keys: np.ndarray, held: np.ndarray):
    """Sums over the tokens whose counts are at hand, and the other words of every text with their frequencies."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        halves, places = maxent.halves(), Places(keys)
        for batch in batches:
            for chunk in chunks(batch.column("text"), TEXT_BYTES):
                found = tokens(chunk)
                n = len(chunk.offsets) - 1
                at, known = places.find(found.hash)
                count = np.zeros(len(found.hash))
                count[known] = held[at[known]]
                logs, rest = maxent.log_probabilities(found)
                counted = np.log10(count + 1)
                # What context adds holds for words of the training texts; the others' are told apart later.
                gain = np.zeros(len(logs))
                gain[rest] = halves.gain(found, np.flatnonzero(rest)) / np.log(10)
                logs = logs / np.log(10) + np.where(rest, counted, 0) + np.where(known, gain, 0)
                others = np.flatnonzero(~known)
                pairs = np.lexsort((found.hash[others], found.row[others]))
                key, row = found.hash[others][pairs], found.row[others][pairs]
                first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]))[:len(key)])
                ends = np.searchsorted(row[first], np.arange(n + 1)).astype(np.int32)
                size = np.bincount(found.row, minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, n), pa.array(size), pa.array(np.bincount(found.row, known, n).astype(np.int64)),
                     pa.array(np.bincount(found.row, rest, n).astype(np.int64)), pa.array(np.bincount(found.row, counted, n)),
                     pa.array(np.bincount(found.row, logs, n)), pa.ListArray.from_arrays(ends, key[first].view(np.int64)),
                     pa.ListArray.from_arrays(ends, np.diff(first, append=len(key))),
                     pa.ListArray.from_arrays(ends, np.add.reduceat(gain[others][pairs], first) if len(first) else np.zeros(0))],
                    names=["doc_id", "n_tokens", "n_held", "n_rest", "counted", "logs", "others", "times", "gains"])
    return score


def text_scores(documents: DataFrame, learned: Learned) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities)."""
    schema = ("doc_id long, n_tokens long, n_held long, n_rest long, counted double, logs double,"
              " others array<long>, times array<long>, gains array<double>")
    scored = staged(doc_texts(documents).mapInArrow(_scored(learned.maxent, learned.keys, learned.held), schema)
                    .withColumn("row", F.monotonically_increasing_id()), "text_sums")
    others = scored.select("row", F.explode(F.arrays_zip("others", "times", "gains")).alias("o")).select(
        "row", F.col("o.others").alias("key"), F.col("o.times").alias("times"), F.col("o.gains").alias("gain"))
    found = others.join(learned.counts, "key").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_counted"),
        F.sum("gain").alias("more_gained"))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(learned.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(learned.tokens + learned.distinct + 1)).alias("base_score"),
        (F.col("logs") + F.coalesce(F.col("more_counted") + F.col("more_gained"), F.lit(0.0)) - F.col("n_rest") * math.log10(learned.maxent.rest)).alias("score"))
