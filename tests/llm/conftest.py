"""Made-up corpora for the tests of this folder: invented words, with copies, edits and odd rows."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"e{rng.randrange(10 ** 6)}"
    return out


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from (doc_id, text) pairs, or (doc_id, text, source)."""
    def make(rows, partitions=3):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", len(r[1]) if r[1] else None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a single word, non-ASCII text, control characters and a long repetition."""
    return [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "Éa ñ 漢字 🙂 ß"), (905, "a\x00b \x1c c d"),
            (906, "x" * 700), (907, "again and " * 400), (908, "x" * 700)]
