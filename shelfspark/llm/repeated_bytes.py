"""Removal of byte strings that already occurred earlier in the corpus, by suffix sorting.

Texts are UTF-8 bytes.  A byte is removed when it lies in a string of ``LENGTH`` bytes
that also starts earlier: in a document with a smaller doc_id, or earlier in the same
one, overlaps included.  Strings never cross documents and are judged on the input.

1. Every string of LENGTH bytes picks an *anchor* inside it, the ``ANCHOR_BYTES`` with
   the smallest hash, so equal strings pick equal anchors.  Neighbouring strings mostly
   share one; together they form a *fragment* around it.
   A frequent line or phrase would gather very many different fragments around one
   anchor.  Anchors with many of them in a sample are therefore extended: strings with
   many bytes before the anchor by bytes before it, the others by bytes after it, and
   again while many are left.  Equal strings still share the extended anchor.  An anchor that the
   sample missed is found when its fragments are grouped, and extended in another pass.
2. Anchors are grouped over the corpus.  One that occurs once has no repeats.  Of equal
   fragments all but the earliest are repeated as a whole, which each task settles for
   its own documents before anything is shuffled.
3. Different fragments with an equal anchor repeat each other in part.  They are brought
   together in shards of about ``SHARD_BYTES``, whose suffixes are put in order with the
   bytes that neighbours share (:mod:`shelfspark.llm.induced_sort`, which works in
   disk-backed queues).  Neighbours that share LENGTH bytes are equal strings, and all
   but the earliest are repeated.

Null texts count as empty, rows without a doc_id are left out, rows that repeat a doc_id
count as one document, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.induced_sort import suffix_blocks
from shelfspark.llm.packed import BucketWriter, groups, read_bucket, schema
from shelfspark.llm.removal import covered, list_column, with_ranges
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import Chunk, chunks, doc_texts, range_hash, range_sums

LENGTH = 100
ANCHOR_BYTES = 40
#: Text that is compared at once, unless a single anchor has more.
SHARD_BYTES = 4 << 20
#: Text that is searched for frequent anchors, and how many different fragments one may have there.
SAMPLE_BYTES = 16 << 20
FREQUENT = 32
#: Text around a single anchor that is too much to compare at once.
CROWDED_BYTES = 16 << 20

_RECORDS = {"anchor": "u8", "content": "u8", "doc": "i8", "start": "i4", "strings": "u1"}
_RISING = ("doc",)
_PLACE = np.uint64((1 << 31) - 1)


class _Fragments(NamedTuple):
    """Fragments of a chunk: their anchors' places and hashes, and the first and last string around each.

    All strings of a fragment have ``low`` to ``high`` bytes before the anchor.
    """

    place: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> _Fragments:
        return _Fragments(*(column[mask] for column in self))


def _anchored(chunk: Chunk) -> tuple[np.ndarray, _Fragments]:
    """The chunk's running sums and its fragments."""
    n = len(chunk.data)
    starts = n - LENGTH + 1
    ends = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))
    inside = np.flatnonzero(np.arange(max(starts, 0)) + LENGTH <= ends[:max(starts, 0)])
    sums = range_sums(chunk.data)
    if not len(inside):
        none = np.zeros(0, np.int64)
        return sums, _Fragments(none, none.astype(np.uint64), none, none, none, none)
    grams = np.arange(n - ANCHOR_BYTES + 1)
    grams = range_hash(sums, grams, grams + ANCHOR_BYTES)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    choices, width = LENGTH - ANCHOR_BYTES + 1, 1
    while 2 * width <= choices:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:starts], least[choices - width:choices - width + starts])
    anchor = (least[inside] & _PLACE).astype(np.int64)
    edges = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
    place = anchor[edges[:-1]]
    return sums, _Fragments(place, grams[place], inside[edges[:-1]], inside[edges[1:] - 1],
                            np.zeros(len(place), np.int64), np.full(len(place), LENGTH - ANCHOR_BYTES))


def _extended(sums: np.ndarray, found: _Fragments, frequent: np.ndarray) -> _Fragments:
    """The fragments, with those around ``frequent`` anchors (sorted) cut in two around longer ones until none is left.

    The longer anchor is all that strings with ``low`` to ``high`` bytes before the anchor
    have in common; at the end it is the whole string.
    """
    done = []
    while len(frequent) and len(found.place):
        at = np.minimum(np.searchsorted(frequent, found.anchor), len(frequent) - 1)
        cut = (frequent[at] == found.anchor) & (found.low < found.high)
        done.append(found.where(~cut))
        place, _, start, last, low, high = found.where(cut)
        middle = (low + high + 1) // 2
        halves = ((place, start, np.minimum(last, place - middle), middle, high),
                  (place, np.maximum(start, place - middle + 1), last, low, middle - 1))
        place, start, last, low, high = (np.concatenate(x) for x in zip(*halves))
        some = start <= last
        place, start, last, low, high = (x[some] for x in (place, start, last, low, high))
        found = _Fragments(place, range_hash(sums, place - low, place - high + LENGTH), start, last, low, high)
    if not done:
        return found
    found = _Fragments(*(np.concatenate(x) for x in zip(*done, found)))
    return found.where(np.argsort(found.start, kind="stable"))


def _frequent_anchors(texts: DataFrame, sample_bytes: int) -> np.ndarray:
    """Sorted hashes of the anchors, extended ones included, with more than FREQUENT different fragments in a sample."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = texts.select("text").sample(min(1.0, sample_bytes / max(size, 1)), seed=1).toArrow()
    found = [_anchored(chunk) for chunk in chunks(sample.column("text"))]
    frequent = np.zeros(0, np.uint64)
    while found:
        parts = []
        for sums, fragments in found:
            part = _extended(sums, fragments, frequent)
            part = part.where(part.low < part.high)
            parts.append((part.anchor, range_hash(sums, part.start, part.last + LENGTH)))
        anchor, content = (np.concatenate(x) for x in zip(*parts))
        order, first, _ = groups(anchor, content)
        anchors, times = np.unique(anchor[order[first]], return_counts=True)
        if not (times > FREQUENT).any():
            break
        frequent = np.union1d(frequent, anchors[times > FREQUENT])
    return frequent


def _equal_fragments(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All fragments that equal an earlier one are finished; the earliest of each content is left over."""
    anchor, content, doc, start, strings = columns
    keep = np.ones(len(anchor), bool)
    several = np.flatnonzero(_repeated(anchor))
    if len(several):
        order, first, size = groups(anchor[several], content[several], doc[several], start[several])
        order = several[order]
        same = np.zeros(len(order), bool)
        same[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
        lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        later = same & ((doc[order] != doc[order[lead]]) | (start[order] != start[order[lead]]))
        keep[order[same]] = False
        done = order[later]
    else:
        done = several
    return keep, [np.zeros(len(done), np.uint64), doc[done], start[done], strings[done]]


def _repeated(values: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    order, _, size = groups(values)
    mask = np.zeros(len(values), bool)
    mask[order] = np.repeat(size > 1, size)
    return mask


def _fragment_writer(buckets: int, frequent: np.ndarray):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = BucketWriter(_RECORDS, buckets, _RISING, _equal_fragments)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for chunk in chunks(batch.column("text")):
                sums, found = _anchored(chunk)
                _, anchor, start, last, _, _ = _extended(sums, found, frequent)
                row = np.searchsorted(chunk.offsets, start, side="right") - 1
                yield from out.add(anchor, range_hash(sums, start, last + LENGTH), ids[chunk.first + row],
                                   start - chunk.offsets[row], last - start + 1)
        yield from out.flush()
    return write


def _settler(crowded_bytes: int):
    def settle(table: pa.Table) -> pa.Table:
        return _settle_bucket(table, crowded_bytes)
    return settle


def _settle_bucket(table: pa.Table, crowded_bytes: int) -> pa.Table:
    """Repeated ranges (shard null), and the fragments that must be compared in a shard.

    Where more than ``crowded_bytes`` lie around one anchor, one row names it in ``crowded`` instead.
    """
    columns, finished = read_bucket(table, _RECORDS, _RISING)
    keep, more = _equal_fragments(columns)
    doc, start, strings = (np.concatenate(x) for x in list(zip(finished, more))[1:])
    left = [c[keep] for c in columns]
    several = _repeated(left[0])
    anchor, *left = (left[i][several] for i in (0, 2, 3, 4))
    size = left[2].astype(np.int64) + LENGTH - 1
    order, first, n = groups(anchor)
    around = np.add.reduceat(size[order], first) if len(first) else size
    crowded = anchor[order[first[around > crowded_bytes]]]
    if len(crowded):
        return pa.table({"doc_id": pa.nulls(len(crowded), pa.int64()), "start": pa.nulls(len(crowded), pa.int32()),
                         "end": pa.nulls(len(crowded), pa.int32()), "shard": pa.nulls(len(crowded), pa.int64()), "crowded": crowded.view(np.int64)})
    shard = pa.array((table.column("bucket")[0].as_py() << 32) + _shards(anchor, size))
    doc, start, strings = (np.concatenate(x) for x in zip((doc, start, strings), left))
    return pa.table({"doc_id": doc, "start": start, "end": start + strings.astype(np.int32) + np.int32(LENGTH - 1),
                     "shard": pa.concat_arrays([pa.nulls(len(doc) - len(shard), pa.int64()), shard]),
                     "crowded": pa.nulls(len(doc), pa.int64())})


def _shards(anchor: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Number of the shard of each fragment: whole anchors, about SHARD_BYTES together."""
    order, first, n = groups(anchor)
    before = np.cumsum(size[order]) - size[order]
    shard = np.empty(len(anchor), np.int64)
    shard[order] = np.repeat(before[first] // SHARD_BYTES, n)
    return shard


def _read_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends, shards = (list_column(batch, c) for c in ("starts", "ends", "shards"))
        for chunk in chunks(batch.column("text")):
            for i in range(len(chunk.offsets) - 1):
                row = chunk.first + i
                text = chunk.text(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards[row]), pa.array([batch.column("doc_id")[row].as_py()] * len(shards[row]), pa.int64()),
                     pa.array(starts[row]), pa.array([text[a:b] for a, b in zip(starts[row].tolist(), ends[row].tolist())], pa.binary())],
                    names=["shard", "doc_id", "start", "bytes"])


def _compare_shard(table: pa.Table) -> pa.Table:
    """Ranges of strings that also start earlier in the shard."""
    doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    pieces = [np.frombuffer(b.as_py(), np.uint8) for b in table.column("bytes")]
    size = np.array([len(p) for p in pieces])
    first = np.cumsum(size + 1) - size - 1
    symbols = np.ones(int((size + 1).sum()) + 1, np.uint16)  # 1 stands between fragments
    symbols[-1] = 0
    for a, p in zip(first.tolist(), pieces):
        symbols[a:a + len(p)] = p.astype(np.uint16) + 2
    repeated = np.zeros(len(symbols), bool)
    earliest = np.zeros(0, np.int64)  # of the equal strings that the next block may continue
    for at, common in suffix_blocks(symbols, LENGTH):
        equal = np.cumsum(common < LENGTH)
        open_group = equal[-1]
        owner = np.searchsorted(first, at, side="right") - 1
        wanted = at - first[owner] <= size[owner] - LENGTH
        at, equal = np.append(earliest, at[wanted]), np.append(np.zeros(len(earliest), np.int64), equal[wanted])
        owner = np.searchsorted(first, at, side="right") - 1
        where = start[owner] + at - first[owner]
        order = np.lexsort((where, doc[owner], equal))
        at, equal, where, owner = at[order], equal[order], where[order], owner[order]
        lead = np.maximum.accumulate(np.where(np.diff(equal, prepend=-1) != 0, np.arange(len(at)), 0))
        later = (doc[owner] != doc[owner[lead]]) | (where != where[lead])
        repeated[at[later]] = True
        earliest = at[(equal == open_group) & ~later]
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    a, b = edges[::2], edges[1::2]  # a fragment ends in places that are no string, so runs stay inside one
    owner = np.searchsorted(first, a, side="right") - 1
    begin = (start[owner] + a - first[owner]).astype(np.int32)
    return pa.table({"doc_id": doc[owner], "start": begin, "end": begin + (b - a + LENGTH - 1).astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends = list_column(batch, "starts"), list_column(batch, "ends")
        rows = []
        for chunk in chunks(batch.column("text")):
            for i, (a, b) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())):
                gone = covered(starts[chunk.first + i], ends[chunk.first + i], b - a)
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((b - a, int(gone.sum()), spans, chunk.data[a:b][~gone].tobytes()))
        columns = list(zip(*rows)) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_bytes(documents: DataFrame, sample_bytes: int = SAMPLE_BYTES, crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes)."""
    texts = doc_texts(documents)
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent_anchors(texts, sample_bytes)
    while True:
        fragments = texts.mapInArrow(_fragment_writer(buckets, frequent), schema(_RECORDS)).groupBy("bucket")
        settled = staged(fragments.applyInArrow(_settler(crowded_bytes), "doc_id long, start int, end int, shard long, crowded long"),
                         "fragments")
        # Anchors that the sample missed are extended too; there is at most one in crowded_bytes of text.
        missed = settled.where("crowded is not null").select("crowded").distinct().toArrow().column("crowded").to_numpy()
        if not len(missed):
            break
        frequent = np.union1d(frequent, missed.view(np.uint64))
    partly = settled.where("shard is not null").groupBy("doc_id").agg(
        *(F.collect_list(F.struct("start", "end", "shard")).getField(c).alias(f"{c}s") for c in ("start", "end", "shard")))
    shards = texts.join(partly, "doc_id").mapInArrow(_read_fragments, "shard long, doc_id long, start int, bytes binary")
    compared = staged(shards.groupBy("shard").applyInArrow(_compare_shard, "doc_id long, start int, end int"), "compared")
    ranges = settled.where("shard is null").select("doc_id", "start", "end").union(compared)
    return with_ranges(texts, ranges).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
