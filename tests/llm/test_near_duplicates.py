from __future__ import annotations

import random

import numpy as np

from shelfspark.llm.components import connected_components
from shelfspark.llm.near_duplicates import near_duplicates, superminhash
from tests.llm.conftest import edited, sentence

SPACES = " \t\n\x0b\x0c\r"


def shingles(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in SPACES else c for c in lowered).split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Every pair compared, links joined by depth-first search."""
    sets = {d: shingles(t) for d, t in rows}
    ids = sorted(sets)
    near = {d: [] for d in ids}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                near[a].append(b)
                near[b].append(a)
    component = {}
    for d in ids:
        todo = [d]
        while todo:
            x = todo.pop()
            if x not in component:
                component[x] = d
                todo += near[x]
    return {d: (len(sets[d]), component[d], component[d] == d) for d in ids}


def test_equals_comparing_all_pairs(make_documents, odd_rows):
    rng = random.Random(5)
    rows = list(odd_rows)
    for g in range(12):
        base = sentence(rng, rng.choice([4, 9, 60, 300]))
        for c in range(rng.choice([1, 2, 25])):
            rows.append((g * 30 + c, " ".join(edited(rng, base, c % 5))))
    # A chain: each text is near the next one only.
    chain = sentence(rng, 240)
    rows += [(500 + i, " ".join(chain[12 * i:12 * i + 120]).upper()) for i in range(10)]
    found = near_duplicates(make_documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_empty_table_and_repeated_ids(make_documents):
    assert near_duplicates(make_documents([])).count() == 0
    found = near_duplicates(make_documents([(1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (2, "a b c d e f")]))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1)]


def test_signatures_estimate_the_overlap():
    rng = np.random.default_rng(1)
    for n in (3, 40, 2000):
        shared, own, other = (rng.integers(0, 2 ** 63, k, dtype=np.uint64) for k in (3 * n, n, n))
        a, b = superminhash([np.concatenate((shared, own)), np.concatenate((shared, other))], slots=1024)
        assert abs((a == b).mean() - 0.6) < 0.06


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 100L as a, 90L as b"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 100: 90}
