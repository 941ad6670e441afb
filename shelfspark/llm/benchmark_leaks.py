"""Documents that contain benchmark items, by size-partitioned MinHash containment search.

An item is contained in a document when at least ``CONTAINED_PERCENT`` of its distinct
five-word shingles (A-Z in lower case) stand in it.  An item of forty words is a tiny part
of a long document, so whole-document signatures would never agree with it.  Items are
therefore partitioned by size, and every document is searched in overlapping windows a
little longer than the items of each partition: the smallest hash of a window under each
of ``PERMUTATIONS`` permutations is looked up among those of the items.  One agreement
makes a candidate, which is confirmed by counting the item's shingles in the document.

At a containment of 0.75 a candidate is missed with a probability below 1e-5.  Items of
fewer than ``TINY_SHINGLES`` shingles are searched in windows of a single shingle, which
misses none.  Items of one to four words count as a single shingle, their whole word
sequence, and are contained where it stands in a document.  Items without words are in none.

The items are searched in blocks of bounded size, so each task holds one block and no
document is ever shuffled.  Null texts count as empty, rows without a doc_id are left out,
repeated item rows count once, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.text_arrays import Words, chunks, doc_texts, mix, ngrams, shingle_sets, words

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75
PERMUTATIONS = 64
SEGMENT = 16
TINY_SHINGLES = 8
#: Bytes of item texts that are searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20

_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Partition:
    """Items that are searched in windows of ``segments`` segments (0: of single shingles)."""

    def __init__(self, segments: int, items: list[int], sets: list[np.ndarray]):
        self.segments = segments
        self.items = np.array(items)
        self.least = [np.array([(sets[i] * factor).min() for i in items]) for factor in _FACTORS]
        self.order = [np.argsort(v) for v in self.least]
        self.filters = []
        for values in self.least:
            bits = np.zeros(1 << 16, bool)
            bits[values >> np.uint64(20) & np.uint64(0xFFFF)] = True
            self.filters.append(bits)

    def matches(self, k: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` that hold an item's smallest hash under permutation ``k``, and the items."""
        at = np.flatnonzero(self.filters[k][values >> np.uint64(20) & np.uint64(0xFFFF)])
        inner = self.least[k][self.order[k]]
        low, high = (np.searchsorted(inner, values[at], side) for side in ("left", "right"))
        n = high - low
        places = np.repeat(at, n)
        within = np.arange(len(places)) - np.repeat(np.cumsum(n) - n, n)
        return places, self.items[self.order[k][np.repeat(low, n) + within]]


class _Phrases:
    """Items of ``n`` words, fewer than a shingle has, that are searched as they stand."""

    def __init__(self, n: int, items: list[int], sets: list[np.ndarray]):
        self.n = n
        self.hashes, of = np.unique(np.concatenate([sets[i] for i in items]), return_inverse=True)
        self.items = [[] for _ in self.hashes]
        for i, place in zip(items, of.tolist()):
            self.items[place].append(i)

    def matches(self, found: Words) -> Iterator[tuple[int, int]]:
        """Every text and item that stands in it."""
        grams = ngrams(found.hash, self.n)
        at = np.flatnonzero(np.isin(grams, self.hashes))
        row = np.searchsorted(found.first, at, side="right") - 1
        inside = at + self.n <= found.first[row + 1]
        pairs = row[inside] * len(self.hashes) + np.searchsorted(self.hashes, grams[at[inside]])
        for pair in np.unique(pairs).tolist():
            r, place = divmod(pair, len(self.hashes))
            for i in self.items[place]:
                yield r, i


def _window_least(least: np.ndarray, row: np.ndarray, segments: int) -> np.ndarray:
    """Smallest value over each run of ``segments`` segments, cut at the end of a text."""
    def joined(a, b_from):
        out = a.copy()
        if b_from < len(a):
            same = row[b_from:] == row[:-b_from] if b_from else np.ones(len(a), bool)
            np.minimum(out[:len(a) - b_from], a[b_from:], out=out[:len(a) - b_from], where=same)
        return out
    width = 1
    while 2 * width <= segments:
        least = joined(least, width)
        width *= 2
    return joined(least, segments - width) if segments > width else least


def _searcher(ids: list, sets: list[np.ndarray], n_words: list[int]):
    by_size: dict[int, list[int]] = {}
    by_words: dict[int, list[int]] = {}
    for i, s in enumerate(sets):
        if n_words[i] < SHINGLE_WORDS:
            by_words.setdefault(n_words[i], []).append(i)
            continue
        by_size.setdefault(0 if len(s) < TINY_SHINGLES else -(-len(s) // SEGMENT) + 1, []).append(i)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partitions = [_Partition(segments, items, sets) for segments, items in sorted(by_size.items())]
        phrases = [_Phrases(n, items, sets) for n, items in sorted(by_words.items())]
        for batch in batches:
            docs = batch.column("doc_id")
            for chunk in chunks(batch.column("text")):
                found = words(chunk, lower=True)
                count = np.maximum(np.diff(found.first) - SHINGLE_WORDS + 1, 0)
                first = np.cumsum(count) - count
                row = np.repeat(np.arange(len(count)), count)
                rows = [(docs[chunk.first + r].as_py(), ids[i], 1, 1) for p in phrases for r, i in p.matches(found)]
                grams = ngrams(found.hash, SHINGLE_WORDS)[found.first[row] + np.arange(len(row)) - first[row]]
                cuts = np.flatnonzero((np.arange(len(row)) - first[row]) % SEGMENT == 0)
                pairs = [np.zeros(0, np.int64)]
                for k, factor in enumerate(_FACTORS if len(row) and partitions else ()):
                    hashed = grams * factor
                    least = np.minimum.reduceat(hashed, cuts)
                    for p in partitions:
                        at, item = p.matches(k, _window_least(least, row[cuts], p.segments) if p.segments else hashed)
                        pairs.append((row[cuts[at]] if p.segments else row[at]) * len(sets) + item)
                for pair in np.unique(np.concatenate(pairs)).tolist():
                    r, i = divmod(pair, len(sets))
                    shared = int(np.isin(sets[i], grams[first[r]:first[r] + count[r]]).sum())
                    if 100 * shared >= CONTAINED_PERCENT * len(sets[i]):
                        rows.append((docs[chunk.first + r].as_py(), ids[i], len(sets[i]), shared))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "item_id", "n_shingles", "n_shared"])
    return search


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item it contains: doc_id, item_id, n_shingles of the item and n_shared of them."""
    texts = doc_texts(documents)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shingles long, n_shared long")
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()
        found = [x for c in chunks(block.column("text"), BLOCK_BYTES) for x in _sets_and_words(c)]
        searched = [(i, s, n) for i, (s, n) in zip(block.column("item_id").to_pylist(), found) if n]
        if searched:
            out = out.union(texts.mapInArrow(_searcher(*map(list, zip(*searched))), out.schema))
    return out


def _sets_and_words(chunk) -> Iterator[tuple[np.ndarray, int]]:
    found = words(chunk, lower=True)
    return zip(shingle_sets(found, SHINGLE_WORDS), np.diff(found.first).tolist())
