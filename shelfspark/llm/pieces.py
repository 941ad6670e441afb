"""Token ids of the distinct words of a task, from which whole texts are put together.

The tokenizers this serves never join characters over white space, nor a letter or digit with
the punctuation after it, so a text's ids are those of its words, cut there, in order.  Each distinct word is encoded once per worker process by the
tokenizer itself, which also finds special strings inside it.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfspark.llm.text_arrays import Chunk, Words, chunks, words

#: Words held by one worker process; beyond that it starts anew.
HELD_WORDS = 1_000_000


#: Text in which every way of cutting that this module relies on occurs.
_CUTS = "one two  Three,four five. six\tseven\n\neight; 9 10! (a) b) 5%, c$ d& e* f# g: h? é, ñ ü"


def read_tokenizer(path: str) -> str:
    """The tokenizer file at ``path``; a ValueError where its tokens reach over the places at which words are cut."""
    text = Path(path).read_text(encoding="utf-8")
    tokenizer = WordPieces(text)
    [chunk] = chunks(pa.array([_CUTS]))
    found = words(chunk, cut=True)
    number = tokenizer.numbers(chunk, found)
    ids = [i for a, n in zip(tokenizer.start[number], tokenizer.size[number]) for i in tokenizer.ids[a:a + n].tolist()]
    if ids != tokenizer.tokenizer.encode(_CUTS, add_special_tokens=False).ids:
        raise ValueError(f"{path}: tokens of this tokenizer span white space or punctuation, so words cannot be encoded apart")
    return text


class WordPieces:
    """Ids of word ``i`` are ``ids[start[i]:start[i] + size[i]]``."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self.number: dict[int, int] = {}
        self.size = np.zeros(1 << 16, np.int64)
        self.start = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 17, np.uint32)
        self.used = 0

    def numbers(self, chunk: Chunk, found: Words) -> np.ndarray:
        """The number of every word of a chunk."""
        if len(self.number) > HELD_WORDS:
            self._clear()
        distinct, first, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        numbers = np.array([self.number.get(k, -1) for k in keys], np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            data = chunk.data.tobytes()
            at = first[new]
            words = [data[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist())]
            ids, ends = [], []
            for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
                ids += encoding.ids
                ends.append(len(ids))
            size = np.diff(ends, prepend=0)
            n, total = len(self.number), len(ids)
            self.size, self.start = _room(self.size, n + len(new)), _room(self.start, n + len(new))
            self.ids = _room(self.ids, self.used + total)
            self.size[n:n + len(new)] = size
            self.start[n:n + len(new)] = self.used + np.cumsum(size) - size
            self.ids[self.used:self.used + total] = ids
            self.used += total
            numbers[new] = np.arange(n, n + len(new))
            self.number.update(zip(distinct[new].tolist(), range(n, n + len(new))))
        return numbers[inverse]


def _room(values: np.ndarray, n: int) -> np.ndarray:
    return values if n <= len(values) else np.concatenate((values, np.zeros(max(n, len(values)), values.dtype)))


_held: dict[str, WordPieces] = {}


def word_pieces(tokenizer_json: str) -> WordPieces:
    """The worker process's own :class:`WordPieces` for a tokenizer."""
    if tokenizer_json not in _held:
        _held.clear()
        _held[tokenizer_json] = WordPieces(tokenizer_json)
    return _held[tokenizer_json]
