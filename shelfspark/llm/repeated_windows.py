"""Removal of passages that already stand in an earlier document, by fixed-block anchors.

A passage of ``WINDOW_WORDS`` consecutive words is repeated when the same words also
start in a document with a smaller doc_id.  Every word inside a repeated passage is
removed; all passages are judged on the input.

1. Each document is cut into non-overlapping blocks of ``BLOCK_WORDS`` words, which are
   indexed by hash.  A passage of 2 * BLOCK_WORDS - 1 words holds one whole block,
   wherever it starts.
2. Every rolling window of BLOCK_WORDS words probes the index.  A hit marks the place
   in the later document and the block in the earlier one.
3. Hits are extended: the whole passages around marked places are compared with each
   other, and touching repeated passages join into maximal repeats.

Both comparisons exchange packed hashes by bucket.  Each task first settles its own
documents, so that a passage which very many documents share reaches its bucket only a
few times per task.
Null texts count as empty, rows without a doc_id are left out, rows that repeat a
doc_id count as one document, and other columns are ignored.  Words are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.packed import BucketWriter, groups, read_bucket, schema
from shelfspark.llm.removal import covered, list_column, with_ranges
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import chunks, doc_texts, ngrams, words

WINDOW_WORDS = 13
BLOCK_WORDS = 7

_RECORDS = {"hash": "u8", "doc": "i8", "place": "i4"}
_RISING = ("doc",)


def _places(found, n: int):
    """Text and word number of every run of ``n`` words that stays inside one text, and its number among all runs."""
    count = np.diff(found.first) - n + 1
    count[count < 0] = 0
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return row, place, found.first[row] + place


def _probe_writer(buckets: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = BucketWriter(_RECORDS, buckets, _RISING, _hits)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for chunk in chunks(batch.column("text")):
                found = words(chunk)
                row, place, at = _places(found, BLOCK_WORDS)
                yield from out.add(ngrams(found.hash, BLOCK_WORDS)[at], ids[chunk.first + row], place)
        yield from out.flush()
    return write


def _hits(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Windows that equal a block of an earlier document, and blocks that a later window equals.

    Left over are the windows that are no hit yet, and of each hash the earliest
    block and the latest window.
    """
    hashes, doc, place = columns
    order, first, size = groups(hashes)
    keep = np.ones(len(order), bool)
    several = np.repeat(size > 1, size)
    order, size = order[several], size[size > 1]
    if not len(order):
        return keep, [doc[:0], place[:0]]
    first = np.cumsum(size) - size
    doc, place = doc[order], place[order]
    block = place % BLOCK_WORDS == 0
    block_doc = np.where(block, doc, np.iinfo(np.int64).max)
    earliest = np.repeat(np.minimum.reduceat(block_doc, first), size)
    latest = np.repeat(np.maximum.reduceat(doc, first), size)
    hit = (doc > earliest) | (block & (doc < latest))
    keep[order] = ~hit | (block_doc == earliest) | (doc == latest)
    return keep, [doc[hit], place[hit]]


def _later(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Passages that also start in an earlier document; left over are those of each hash's earliest document."""
    hashes, doc, place = columns
    order, first, size = groups(hashes)
    keep = np.ones(len(order), bool)
    if len(order):
        keep[order] = doc[order] == np.repeat(np.minimum.reduceat(doc[order], first), size)
    return keep, [doc[~keep], place[~keep]]


def _reader(settle, length: int):
    """Settle a whole bucket and return its finished records as ranges of ``length`` words."""
    def read(table: pa.Table) -> pa.Table:
        columns, finished = read_bucket(table, _RECORDS, _RISING)
        doc, place = (np.concatenate(x) for x in zip(finished, settle(columns)[1]))
        return pa.table({"doc_id": doc, "start": place, "end": place + np.int32(length)})
    return read


def _passage_writer(buckets: int):
    """Hashes of all passages that hold a marked place."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = BucketWriter(_RECORDS, buckets, _RISING, _later)
        for batch in batches:
            ids, marks = batch.column("doc_id").to_numpy(), list_column(batch, "starts")
            for chunk in chunks(batch.column("text")):
                found = words(chunk)
                row, place, at = _places(found, WINDOW_WORDS)
                near = np.zeros(len(found.hash) + 1, np.int64)
                for i, first in enumerate(found.first[:-1]):
                    marked = marks[chunk.first + i]
                    if len(marked):
                        np.add.at(near, first + np.maximum(0, marked - (WINDOW_WORDS - BLOCK_WORDS)), 1)
                        np.add.at(near, first + marked + 1, -1)
                keep = np.cumsum(near)[at] > 0
                yield from out.add(ngrams(found.hash, WINDOW_WORDS)[at[keep]], ids[chunk.first + row[keep]], place[keep])
        yield from out.flush()
    return write


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends = list_column(batch, "starts"), list_column(batch, "ends")
        rows = []
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
                gone = covered(starts[chunk.first + i], ends[chunk.first + i], b - a)
                text = chunk.text(i)
                base = int(chunk.offsets[i])
                kept = [text[s:e] for s, e in zip((found.start[a:b][~gone] - base).tolist(), (found.end[a:b][~gone] - base).tolist())]
                rows.append((b - a, int(gone.sum()), b" ".join(kept)))
        n, removed, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def cut_repeated_windows(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text (the kept words joined by one space)."""
    texts = doc_texts(documents)
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = "doc_id long, start int, end int"
    probes = texts.mapInArrow(_probe_writer(buckets), schema(_RECORDS))
    marks = staged(probes.groupBy("bucket").applyInArrow(_reader(_hits, BLOCK_WORDS), ranges), "block_hits")
    marked = with_ranges(texts, marks).where("starts is not null")
    passages = marked.mapInArrow(_passage_writer(buckets), schema(_RECORDS))
    repeats = staged(passages.groupBy("bucket").applyInArrow(_reader(_later, WINDOW_WORDS), ranges), "repeated_passages")
    cut = with_ranges(texts, repeats).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept binary")
    return cut.select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
