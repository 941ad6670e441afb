from __future__ import annotations

import random

from shelfspark.llm import benchmark_leaks as module
from tests.llm.conftest import edited, sentence
from tests.llm.test_near_duplicates import shingles


def test_equals_comparing_every_document_with_every_item(spark, make_documents, odd_rows, monkeypatch):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (5, 6, 9, 12, 13, 20, 21, 36, 40, 59, 150, 400) for _ in range(4)]
    rows = list(odd_rows)
    for d in range(250):
        parts = sentence(rng, rng.choice([0, 3, 200, 900]))
        for item in rng.sample(items, rng.randrange(3)):
            parts += edited(rng, item, rng.randrange(1 + len(item) // 30)) + sentence(rng, rng.randrange(50))
        rows.append((d, " ".join(parts).title()))
    table = [(i, " ".join(w)) for i, w in enumerate(items)] + [(0, " ".join(items[0])), (70, None), (71, "w1 w2"), (72, "")]
    table += [(80 + n, " ".join(items[20][3:3 + n]).upper()) for n in (1, 2, 3, 4)] + [(90, items[20][3]), (91, "one"), (92, "\n")]
    monkeypatch.setattr(module, "BLOCK_BYTES", 9000)
    found = module.benchmark_leaks(make_documents(rows), spark.createDataFrame(table, "item_id long, text string")).collect()
    expected = set()
    item_sets = {i: shingles(t) for i, t in table if t and len(t.split()) >= 5}
    phrases = {i: f" {' '.join(t.lower().split())} " for i, t in table if t and 0 < len(t.split()) < 5}
    for d, t in rows:
        have = shingles(t)
        expected |= {(d, i, len(s), len(s & have)) for i, s in item_sets.items() if 100 * len(s & have) >= 75 * len(s)}
        expected |= {(d, i, 1, 1) for i, p in phrases.items() if p in f" {' '.join((t or '').lower().split())} "}
    assert len(expected) > 150
    assert {i for _, i, _, _ in expected} >= {81, 82, 83, 84, 90, 91}
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_empty_tables(spark, make_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert module.benchmark_leaks(make_documents([(1, "a b c d e f")]), none).count() == 0
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert module.benchmark_leaks(make_documents([]), some).count() == 0
