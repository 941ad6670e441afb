"""Suffix order of a byte text with common-prefix values, by induced sorting in disk-backed queues.

A suffix is of type S if it is smaller than the one that starts a byte later, else of
type L.  Only the S suffixes that follow an L suffix are sorted directly; scanning them
in order yields the order of all L suffixes, and scanning those backwards the order of
all S suffixes.  The scan needs a priority queue by first byte in which equal bytes keep
their order, so it is one queue per byte value, read and filled in blocks.  Each queued
suffix carries how many bytes it shares with the one before it, which follows from the
suffixes that induced both.  Queues past ``QUEUE_BYTES`` continue in a temporary file
that vanishes with the task.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

QUEUE_BYTES = 1 << 20
_ENTRY = np.dtype([("at", "<i8"), ("common", "<i2")])


class _Queue:
    """First in, first out, for blocks of entries."""

    def __init__(self):
        self.file = tempfile.SpooledTemporaryFile(max_size=QUEUE_BYTES)
        self.read = self.written = 0

    def push(self, entries: np.ndarray) -> None:
        self.file.seek(self.written)
        self.file.write(entries.tobytes())
        self.written += entries.nbytes

    def pop(self) -> np.ndarray:
        """All that is queued now, up to a block of QUEUE_BYTES."""
        size = min(self.written - self.read, QUEUE_BYTES // _ENTRY.itemsize * _ENTRY.itemsize)
        self.file.seek(self.read)
        self.read += size
        return np.frombuffer(self.file.read(size), _ENTRY)

    def backwards(self) -> Iterator[np.ndarray]:
        """All that was ever queued, in blocks of QUEUE_BYTES from the last to the first."""
        size = QUEUE_BYTES // _ENTRY.itemsize * _ENTRY.itemsize
        for start in range((self.written - 1) // size * size, -1, -size):
            self.file.seek(start)
            yield np.frombuffer(self.file.read(min(size, self.written - start)), _ENTRY)


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, up to ``limit``."""
    shared = np.full(len(a), limit, np.int16)
    going = np.arange(len(a))
    last = len(text) - 1
    for depth in range(limit):
        same = (text[np.minimum(a[going] + depth, last)] == text[np.minimum(b[going] + depth, last)])
        shared[going[~same]] = depth
        going = going[same]
        if not len(going):
            break
    return shared


def _ranked(*keys: np.ndarray) -> np.ndarray:
    """Rank of each tuple of keys; equal tuples share a rank."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        inner = key[order]
        new[1:] |= inner[1:] != inner[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _sort_starred(text: np.ndarray, starred: np.ndarray, limit: int) -> np.ndarray:
    """Order of the S suffixes that follow an L suffix.

    The pieces between them are ranked four symbols at a time, and become the symbols
    of a text a third as long, whose suffixes are ranked by doubling until all differ
    or ``limit`` symbols are compared.
    """
    ends = np.append(starred[1:], len(text) - 1)
    rank = np.zeros(len(starred), np.int64)
    going = np.arange(len(starred))
    depth = 0
    while len(going):
        packed = np.zeros(len(going), np.uint64)
        for j in range(depth, depth + 4):
            at = starred[going] + j
            inside = at <= ends[going]
            symbol = np.where(inside, text[np.minimum(at, len(text) - 1)], 0)
            symbol[at == ends[going] + 1] = 0xFFFF  # an ended piece is larger than one that goes on
            packed = packed << np.uint64(16) | symbol.astype(np.uint64)
        key = np.zeros(len(starred), np.uint64)
        key[going] = packed
        rank = _ranked(rank, key)
        depth += 4
        going = going[starred[going] + depth <= ends[going] + 1]
    step = 1
    while step < limit and rank.max(initial=0) < len(rank) - 1:
        rank = _ranked(rank, np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))[:len(rank)])
        step *= 2
    return np.argsort(rank, kind="stable")


class _Scan:
    """One pass over the suffixes in order that queues the suffix a byte before each of them."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, limit: int):
        self.text, self.wanted, self.limit = text, wanted, limit
        self.queues: dict[int, _Queue] = {}
        self.low = np.zeros(int(text.max(initial=0)) + 1, np.int16)  # least common prefix since a queue's last entry

    def feed(self, at: np.ndarray, common: np.ndarray) -> None:
        """``common[i]`` is what suffix ``at[i]`` shares with the one scanned before it."""
        before = at - 1
        use = np.flatnonzero((at > 0) & self.wanted[before])
        symbol = self.text[before[use]]
        order = np.argsort(symbol, kind="stable")
        use, symbol = use[order], symbol[order]
        np.minimum(self.low, common.min(), out=self.low, where=np.bincount(symbol, minlength=len(self.low)) == 0)
        padded = np.append(common, self.limit)
        for first, last in _runs(symbol):
            c, mine = int(symbol[first]), use[first:last]
            bounds = np.empty(2 * len(mine), np.int64)
            bounds[0], bounds[2::2], bounds[1::2] = 0, mine[:-1] + 1, mine + 1
            shared = np.minimum.reduceat(padded, bounds)[::2]
            shared[0] = min(shared[0], self.low[c])
            entries = np.empty(len(mine), _ENTRY)
            entries["at"], entries["common"] = before[mine], np.minimum(shared + 1, self.limit)
            if c not in self.queues:
                self.queues[c] = _Queue()
                entries["common"][0] = 0
            self.queues[c].push(entries)
            self.low[c] = padded[mine[-1] + 1:].min()

    def drain(self, symbol: int):
        """The queue of one symbol, block by block, with what each block adds to it."""
        queue = self.queues.get(symbol)
        while queue and len(block := queue.pop()):
            yield block["at"].copy(), block["common"].copy()
            self.feed(block["at"], block["common"])


def _runs(values: np.ndarray):
    edges = np.flatnonzero(np.diff(values.astype(np.int64), prepend=-1, append=-1)).tolist()
    return zip(edges[:-1], edges[1:])


def suffix_blocks(text: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of all suffixes from the largest to the smallest, and the bytes each shares with the one before, up to ``limit``.

    ``text`` holds small unsigned integers and ends in a 0 that stands nowhere else.
    Suffixes that share ``limit`` symbols may stand in any order.  The order comes in
    blocks and is never held as a whole.
    """
    n = len(text)
    step = np.diff(text.astype(np.int32))
    turn = np.where(step != 0, np.arange(n - 1), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    small = np.append(step[np.minimum(turn, n - 2)] > 0, True) if n > 1 else np.ones(1, bool)
    del step, turn
    starred = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    starred = starred[_sort_starred(text, starred, limit)]
    shared = np.append(np.int16(0), common_prefix(text, starred[:-1], starred[1:], limit)) if len(starred) else np.zeros(0, np.int16)
    heads = {int(text[starred[a]]): (a, b) for a, b in _runs(text[starred])}

    scan = _Scan(text, ~small, limit)
    symbols = np.flatnonzero(np.bincount(text)).tolist()
    for c in symbols:
        last = None
        for at, _ in scan.drain(c):
            last = at[-1]
        if c in heads:
            a, b = heads[c]
            common = shared[a:b].copy()
            common[0] = _shared_with(text, last, starred[a], limit)
            scan.feed(starred[a:b], common)
    larger = scan.queues
    del starred, shared

    scan = _Scan(text, small, limit)
    for c in reversed(symbols[1:]):
        last = None
        for at, common in scan.drain(c):
            last = at[-1]
            yield at, common
        scan.queues.pop(c, None)
        if c in larger:
            after = None
            for block in larger.pop(c).backwards():
                at = block["at"][::-1]
                if after is None:
                    after = _shared_with(text, last, at[0], limit)
                # backwards, each shares with the next larger one what that one shares with it
                common = np.append(np.int16(after), block["common"][:0:-1])
                after = block["common"][0]
                scan.feed(at, common)
                yield at, common
    yield np.array([n - 1]), np.zeros(1, np.int16)


def suffix_order(text: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`suffix_blocks` as a whole, from the smallest suffix to the largest."""
    at, common = (np.concatenate(x)[::-1] for x in zip(*suffix_blocks(text, limit)))
    return at, np.append(np.int16(0), common[:-1])


def _shared_with(text: np.ndarray, last: int | None, at: int, limit: int) -> int:
    """What the suffix at ``at`` shares with the last one scanned of the same symbol."""
    return 0 if last is None else int(common_prefix(text, np.array([last]), np.array([at]), limit)[0])
