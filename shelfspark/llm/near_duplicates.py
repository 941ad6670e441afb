"""Near-duplicate documents by SuperMinHash signatures.

Two documents are linked when their sets of distinct five-word shingles (A-Z in
lower case) overlap by at least ``similarity`` of their union.  Every document gets
the smallest doc_id reachable over links as its component.

1. Each text gets its shingle set, a fingerprint of that set, and a SuperMinHash
   signature: an element takes the slots of one random permutation in turn, with
   ranks that rise by one each time, and stops as soon as no slot can still improve.
2. Documents with equal sets are one *text class*, named by its smallest doc_id, so
   groups of exact copies are settled by a grouped minimum.
3. The signature is cut into bands.  Classes that share a band are compared with the
   smallest class there, on their full sets, unless sketches of longer signatures
   already lie too far apart.
4. Links are joined into components.  Where a band still holds several components,
   its members are compared across them, so that no link is lost; within a
   component nothing more needs to be compared, so no group is expanded into pairs.

A text without words has an empty set and is linked with nothing.  Null texts count
as empty, rows without a doc_id are left out, and rows that repeat a doc_id keep
their own rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import chunks, doc_texts, mix, shingle_sets, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: At a similarity of 0.75, 32 bands of 4 slots miss a pair with a probability of 5e-6.
SLOTS, BANDS = 128, 32

#: Sketches hold two bits of each of 1024 slots.  At a similarity of 0.75 two of them differ in
#: 256 bits on average, with a deviation of 18, and in more than 345 for one pair in two million.
SKETCH_SLOTS, SKETCH_BITS_APART = 1024, 345

_RANK_BITS = np.uint64(40)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def superminhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` values per set of 64-bit hashes; an empty set keeps the largest value everywhere."""
    signature = np.full((len(sets), slots), _EMPTY, np.uint64)
    size = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):  # in runs of sets that bound the memory for permutations
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + (1 << 25) // slots, side="right")))
        _fill(signature[at:to], sets[at:to])
        at = to
    return signature


def _fill(signature: np.ndarray, sets: list[np.ndarray]) -> None:
    slots = signature.shape[1]
    flat = signature.reshape(-1)
    element = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None  # per element, the part of its permutation that is not yet used up
    for j in range(slots):
        if not len(element):
            break
        draw = mix(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = j + ((draw & np.uint64(0xFFFFFF)) % np.uint64(slots - j)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(element))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, j]
        rank = (draw >> np.uint64(24)) | (np.uint64(j) << _RANK_BITS)
        np.minimum.at(flat, row * slots + slot, rank)
        going = (signature.max(axis=1) >> _RANK_BITS) > j
        keep = going[row]
        if order is None:
            element, row, pick = element[keep], row[keep], pick[keep]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(element), 1))
            order[np.arange(len(element)), pick] = 0
        elif not keep.all():
            element, row, order = element[keep], row[keep], order[keep]


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band of each signature, different between bands."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2]).copy()
    for j in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, j])
    return keys.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """The lowest two bits of all slots, as rows of 64-bit integers."""
    low = np.stack((signature & np.uint64(1), signature >> np.uint64(1) & np.uint64(1)), axis=2)
    return np.packbits(low.reshape(len(signature), -1).astype(bool), axis=1).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            sets = shingle_sets(words(chunk, lower=True), SHINGLE_WORDS)
            n = np.array([len(s) for s in sets])
            prints = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            keys = band_keys(superminhash(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(chunk.first, len(sets)), pa.array(n), pa.array(prints[:, 0]),
                 pa.array(prints[:, 1]),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.reshape(-1))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            bits = sketches(superminhash(shingle_sets(words(chunk, lower=True), SHINGLE_WORDS), SKETCH_SLOTS))
            rows = batch.slice(chunk.first, len(bits))
            places = np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(places, bits.reshape(-1))],
                                             names=["doc_id", "text", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        sides = [[s for c in chunks(batch.column(name)) for s in shingle_sets(words(c, lower=True), SHINGLE_WORDS)]
                 for name in ("text_a", "text_b")]
        keep = []
        for x, y in zip(*sides):
            both = np.concatenate((x, y))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs (a, b) that hold on full sets."""
    a = candidates.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = candidates.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return staged(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_confirmed, "a long, b long"), "similar_pairs")


def _alike(x: str, y: str) -> str:
    """SQL condition that two sketches are close enough for their sets to be similar."""
    apart = " + ".join(f"bit_count({x}[{i}] ^ {y}[{i}])" for i in range(2 * SKETCH_SLOTS // 64))
    return f"{apart} <= {SKETCH_BITS_APART}"


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept (see the module's text)."""
    texts = doc_texts(documents)
    profiles = staged(texts.mapInArrow(
        _profiles, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"), "profiles")
    classes = staged(profiles.where("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b")
                     .agg(F.min("doc_id").alias("class_id")), "text_classes")
    bands = staged(profiles.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
                   .select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    shared = staged(bands.join(shared.select("band", "b"), "band").select("band", F.col("doc_id").alias("a"), "b"),
                    "shared_bands")
    candidates = staged(texts.join(shared.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
                        .mapInArrow(_sketched, "doc_id long, text string, sketch array<long>"), "candidates")
    sketch = candidates.select("doc_id", "sketch")
    hubs = staged(shared.where("a <> b").select("a", "b").distinct()
                  .join(sketch.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), "a")
                  .join(sketch.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y")), "b")
                  .where(_alike("x", "y")).select("a", "b"), "pairs_with_smallest")
    links = _links(hubs, candidates)
    found = connected_components(links)

    # Bands that still hold several components: compare their members across components.
    labelled = shared.join(found, shared.a == found.node, "left").select(
        "band", "a", F.coalesce("component", "a").alias("component"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    mixed = staged(labelled.join(mixed.select("band"), "band")
                   .join(sketch.withColumnRenamed("doc_id", "a"), "a")
                   .join(profiles.select(F.col("doc_id").alias("a"), "bands"), "a"), "mixed_bands")
    other = mixed.select("band", *(F.col(c).alias(f"other_{c}") for c in ("a", "component", "sketch", "bands")))
    # A pair counts in the first band that both have, not in each of them.
    across = mixed.join(other, "band").where(
        f"a > other_a and component <> other_component and {_alike('sketch', 'other_sketch')}"
        " and band = array_intersect(bands, other_bands)[0]")
    across = staged(across.select("a", F.col("other_a").alias("b")).distinct().join(hubs, ["a", "b"], "left_anti"),
                    "pairs_across")
    if not across.isEmpty():
        found = connected_components(links.union(_links(across, candidates)))

    named = classes.join(found, classes.class_id == found.node, "left").select(
        "n_shingles", "print_a", "print_b", F.coalesce("component", "class_id").alias("component"))
    out = profiles.drop("bands", "sketch").join(named, ["n_shingles", "print_a", "print_b"], "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
