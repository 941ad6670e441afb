"""Columns of numbers packed into binary cells, to shuffle many small records cheaply.

A record per word or anchor would cost far more as a Spark row than its few bytes.
Tasks group such records by bucket and ship one row per bucket; the bytes of each
column are laid out plane by plane (all lowest bytes first), so that the planes
which hold only zeros vanish in Spark's shuffle compression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(cell: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(cell, np.uint8).reshape(size, -1).T).view(dtype).reshape(-1)


def schema(columns: dict[str, str]) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in columns)


Settle = Callable[[list[np.ndarray]], tuple[np.ndarray, list[np.ndarray]]]


class BucketWriter:
    """Collects records and cuts them into one row per bucket whenever ``limit`` records are held.

    ``columns`` maps names to dtypes; the first holds the hash that picks the bucket.
    Columns named in ``rising`` are stored as differences, which are small where
    records stay in document order.  ``settle`` looks at the held records first: it
    returns a mask of those that others must still see, and finished records (all
    columns but the hash), which travel in rows of their own, dealt over all buckets.
    So a hash that very many records share reaches its bucket a few times per task.
    """

    def __init__(self, columns: dict[str, str], buckets: int, rising: tuple[str, ...], settle: Settle,
                 limit: int = 1 << 20):
        self.columns, self.buckets, self.rising, self.settle, self.limit = columns, buckets, rising, settle, limit
        self.held: list[list[np.ndarray]] = []
        self.n = 0

    def add(self, *arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Arrays in the order of ``columns``."""
        self.held.append([a.astype(t, copy=False) for a, t in zip(arrays, self.columns.values())])
        self.n += len(arrays[0])
        if self.n >= self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.n:
            return
        columns = [np.concatenate(parts) for parts in zip(*self.held)]
        self.held, self.n = [], 0
        keep, finished = self.settle(columns)
        if len(finished[0]):
            yield self._rows([int(finished[0][0]) % self.buckets], [None, *([c] for c in finished)])
        columns = [c[keep] for c in columns]
        bucket = ((columns[0] >> np.uint64(40)) % np.uint64(self.buckets)).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order].astype(np.int32), prepend=-1, append=-1))
        if len(edges) > 1:
            yield self._rows(bucket[order][edges[:-1]].tolist(), [np.split(c[order], edges[1:-1]) for c in columns])

    def _rows(self, buckets: list[int], parts: list) -> pa.RecordBatch:
        cells = [pa.array(buckets, pa.int32())]
        for name, values in zip(self.columns, parts):
            cells.append(pa.nulls(len(buckets), pa.binary()) if values is None else pa.array(
                [pack(np.diff(v, prepend=v.dtype.type(0)) if name in self.rising else v) for v in values], pa.binary()))
        return pa.RecordBatch.from_arrays(cells, names=["bucket", *self.columns])


def read_bucket(table: pa.Table, columns: dict[str, str], rising: tuple[str, ...]) -> tuple[list, list]:
    """The records of one bucket in the order of ``columns``, and the finished records (without the hash)."""
    names = list(columns)
    done = table.column(names[0]).is_null()

    def read(rows: pa.Table, wanted: list[str]) -> list[np.ndarray]:
        out = []
        for name in wanted:
            parts = [unpack(cell.as_py(), columns[name]) for cell in rows.column(name)]
            parts = [np.cumsum(p, dtype=p.dtype) if name in rising else p for p in parts]
            out.append(np.concatenate(parts) if parts else np.zeros(0, columns[name]))
        return out

    return read(table.filter(pc.invert(done)), names), read(table.filter(done), names[1:])


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal keys together, the start of each group in it, and the group sizes."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    change = np.zeros(len(order), bool)
    change[:1] = True
    for key in keys:
        inner = key[order]
        change[1:] |= inner[1:] != inner[:-1]
    first = np.flatnonzero(change)
    return order, first, np.diff(first, append=len(order))
