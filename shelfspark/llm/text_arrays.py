"""Words and rolling hashes of whole text columns as flat numpy arrays.

Tasks work on Arrow batches without building a Python object per word: a batch's
texts are one byte buffer, words are byte ranges of it, and the hash of any range
follows from running sums of a polynomial.  A word is a run of bytes other than
the ASCII white space 0x09-0x0D and 0x20.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer text is handled whole, on its own.
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

_LETTER_OR_DIGIT = np.isin(_SAME, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))
_PUNCTUATION = np.isin(_SAME, np.frombuffer(b".,;:!?)$%&*#", np.uint8))

_BASE = 0x9E6C63D0876A9A35
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)
_powers: dict[int, np.ndarray] = {}


def doc_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, null texts as empty; rows without a doc_id cannot be named and are left out."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have


class Chunk(NamedTuple):
    """Texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def range_sums(data: np.ndarray, table: np.ndarray = _SAME) -> np.ndarray:
    """Running sums from which :func:`range_hash` gives the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = table[data].astype(np.uint64)
    values += np.uint64(1)
    values *= _power_table(_BASE, len(data))[:len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(sums))[start])


class Words(NamedTuple):
    """Byte range and hash of each word; the words of text ``i`` are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(chunk: Chunk, lower: bool = False, cut: bool = False) -> Words:
    """The words of every text; ``lower`` hashes A-Z as a-z, ``cut`` ends a word before punctuation after A-Z, a-z or 0-9."""
    is_word = ~_SPACE[chunk.data]
    n = len(is_word)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64))
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    begins = is_word & edge[:-1]
    begins[1:] |= is_word[1:] & ~is_word[:-1]
    ends = is_word & edge[1:]
    ends[:-1] |= is_word[:-1] & ~is_word[1:]
    if cut:
        border = _PUNCTUATION[chunk.data[1:]] & _LETTER_OR_DIGIT[chunk.data[:-1]]
        begins[1:] |= border
        ends[:-1] |= border
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = range_sums(chunk.data, _LOWER if lower else _SAME)
    return Words(start, end, range_hash(sums, start, end), np.searchsorted(start, chunk.offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes, runs over text borders included."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for j in range(n):
        out *= _STEP
        out += hashes[j:len(hashes) - n + 1 + j]
    return mix(out)


def shingle_sets(found: Words, n: int = 5) -> list[np.ndarray]:
    """Sorted distinct ``n``-word shingles of each text; with fewer words the whole sequence is the one shingle."""
    grams = ngrams(found.hash, n)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= n:
            s = np.sort(grams[a:b - n + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(ngrams(found.hash[a:b], b - a) if b > a else grams[:0])
    return out
