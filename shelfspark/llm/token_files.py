"""Token ids of a corpus in packed files, in ascending order of doc_id.

The files are a Parquet table of *segments*.  A segment holds the ids of some whole
documents, cut into blocks of ``BLOCK`` ids by patched frame of reference: the block's
smallest id is subtracted, the rest is packed at the bit width that fits most of them, and
the ids that need more are listed beside it.  Columns:

- ``shard``, ``segment``: order of the segments
- ``doc_ids``, ``doc_sizes``: its documents, and their ids in number
- ``first``, ``width``, ``starts``: smallest id, bit width and first byte of each block
- ``packed``: the packed bits, lowest bit first
- ``patch_at``, ``patch_ids``: places in the segment, and ids, of the exceptions

Every document ends in an end id.  Null texts have that id alone, rows without a doc_id are
left out, and rows that repeat a doc_id follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.llm.pieces import read_tokenizer, word_pieces
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import chunks, doc_texts, words

BLOCK = 256
#: Share of a block's ids, in percent, that its bit width must fit.
FITTING = 90
SEGMENT_IDS = 1 << 18

SEGMENTS = ("shard int, segment int, doc_ids array<long>, doc_sizes array<int>, first array<int>, width array<int>, "
            "starts array<int>, packed binary, patch_at array<int>, patch_ids array<int>")


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of ``ids`` in patched frame of reference."""
    blocks = -(-len(ids) // BLOCK)
    values = np.append(ids, np.full(blocks * BLOCK - len(ids), ids[-1] if len(ids) else 0, ids.dtype)).reshape(blocks, BLOCK)
    first = values.min(axis=1, initial=np.iinfo(np.uint32).max)
    values = values - first[:, None]
    bits = np.frexp(values.astype(np.float64))[1]
    width = np.partition(bits, BLOCK * FITTING // 100, axis=1)[:, BLOCK * FITTING // 100] if blocks else bits[:, 0]
    patched = bits > width[:, None]
    at = np.flatnonzero(patched)
    patch_ids = (values + first[:, None]).reshape(-1)[at]
    values[patched] = 0
    size = width * (BLOCK // 8)
    starts = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        each = (values[rows][:, :, None] >> np.arange(w, dtype=np.uint32) & np.uint32(1)).astype(np.uint8)
        packed[starts[rows][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(
            each.reshape(len(rows), w * BLOCK), axis=1, bitorder="little")
    return {"first": first, "width": width, "starts": starts, "packed": packed, "patch_at": at, "patch_ids": patch_ids}


def unpack(n: int, first, width, starts, packed, patch_at, patch_ids) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    values = np.zeros((len(first), BLOCK), np.uint32)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        cells = packed[starts[rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
        each = np.unpackbits(cells, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        for j in range(w):
            values[rows] |= each[:, :, j].astype(np.uint32) << np.uint32(j)
    values += np.asarray(first).astype(np.uint32)[:, None]
    values = values.reshape(-1)
    values[patch_at] = patch_ids
    return values[:n]


def _encoder(tokenizer: str, end_id: int):
    def segment(number: int, docs: list, ids: list) -> pa.RecordBatch:
        flat = np.concatenate(ids)
        cells = pack(flat)
        row = {"shard": TaskContext.get().partitionId(), "segment": number, "doc_ids": docs, "doc_sizes": [len(i) for i in ids],
               **{k: v.tolist() for k, v in cells.items() if k != "packed"}, "packed": cells["packed"].tobytes()}
        kinds = {"shard": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()), "packed": pa.binary()}
        names = [c.split()[0] for c in SEGMENTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([row[n]], kinds.get(n, pa.list_(pa.int32()))) for n in names], names=names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(tokenizer)
        docs, ids, held, number = [], [], 0, 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for chunk in chunks(batch.column("text")):
                found = words(chunk, cut=True)
                word = pieces.numbers(chunk, found)
                size, row = pieces.size[word], found.row()
                at = np.cumsum(size) - size
                count = np.bincount(row, size, len(chunk.offsets) - 1).astype(np.int64) + 1
                out = np.full(int(count.sum()), end_id, np.uint32)
                within = np.arange(int(size.sum())) - np.repeat(at, size)
                out[np.repeat(at + row, size) + within] = pieces.ids[np.repeat(pieces.start[word], size) + within]
                for i, part in enumerate(np.split(out, np.cumsum(count)[:-1])):
                    docs.append(names[chunk.first + i])
                    ids.append(part)
                    held += len(part)
                    if held >= SEGMENT_IDS:
                        yield segment(number, docs, ids)
                        docs, ids, held, number = [], [], 0, number + 1
        if docs:
            yield segment(number, docs, ids)
    return encode


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, write the packed segments below ``spark.checkpoint.dir``, and return that table."""
    tokenizer = read_tokenizer(tokenizer_file)
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = doc_texts(documents).repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return staged(ordered.mapInArrow(_encoder(tokenizer, end_id), SEGMENTS), "token_files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            cell = {n: batch.column(n)[row] for n in batch.schema.names}
            part = {n: cell[n].values.to_numpy() for n in ("doc_sizes", "first", "width", "starts", "patch_at", "patch_ids")}
            sizes = part.pop("doc_sizes").astype(np.int64)
            ids = unpack(int(sizes.sum()), packed=np.frombuffer(cell["packed"].as_py(), np.uint8), **part)
            before = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [cell["doc_ids"].values, pa.array(before + cell["start"].as_py()), pa.array(sizes),
                 pa.array([p.tobytes() for p in np.split(ids.astype("<u4"), before[1:])], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 32 bits)."""
    size = F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = files.select("shard", "segment", size.alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row per shard
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    inner = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.withColumn("ahead", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(shards, "shard")
                    .select("shard", "segment", (F.col("ahead") + F.col("shard_start")).alias("start")), "segment_starts")
    return files.join(starts, ["shard", "segment"]).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
