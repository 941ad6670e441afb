from __future__ import annotations

import numpy as np
import pytest

from shelfspark.llm import induced_sort
from shelfspark.llm.induced_sort import suffix_order


def check(text: bytes, limit: int):
    symbols = np.append(np.frombuffer(text, np.uint8).astype(np.uint16) + 1, 0).astype(np.uint16)
    at, common = suffix_order(symbols, limit)
    assert sorted(at.tolist()) == list(range(len(symbols)))
    whole = text + b""
    heads = [whole[i:i + limit] for i in at.tolist()]
    assert heads == sorted(heads)
    for i in range(1, len(heads)):
        x, y = heads[i - 1], heads[i]
        shared = next((k for k in range(min(len(x), len(y))) if x[k] != y[k]), min(len(x), len(y)))
        assert common[i] == min(shared, limit), (i, x, y)


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"mississippi", b"a" * 300, b"ab" * 200, b"ba" * 99 + b"c" * 150 + b"b",
                                  b"the cat and the dog and the cat " * 9])
def test_known_texts(text):
    for limit in (1, 5, 40):
        check(text, limit)


def test_random_texts_with_queues_on_disk(monkeypatch):
    monkeypatch.setattr(induced_sort, "QUEUE_BYTES", 50)
    rng = np.random.default_rng(3)
    for letters in (1, 2, 3, 20, 250):
        for _ in range(15):
            text = rng.integers(0, letters, rng.integers(1, 250)).astype(np.uint8).tobytes()
            check(text + text[:60] + b"!" + text, 30)
