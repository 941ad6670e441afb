from __future__ import annotations

import random
from collections import defaultdict

from shelfspark.llm.source_mix import mix_sources


def targets(sizes):
    """Shares by weight, cut and reshared until none is above three times its source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        above = {s for s in names if share[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not above:
            return share
        full |= above


def test_sources_come_near_their_targets(make_documents):
    rng = random.Random(8)
    rows, sizes = [], defaultdict(int)
    for d in range(700):
        source = rng.choice(["a"] * 30 + ["b", "é", None, "c", "B"] + ["z"] * 6)
        n = rng.choice([0, 1, 30, 200, 900])
        rows.append((d, "w " * n if n else rng.choice([None, " "]), source))
        sizes[source] += n
    found = mix_sources(make_documents(rows)).collect()
    expected, taken = targets(sizes), defaultdict(int)
    assert len(found) == 700
    for r in found:
        assert r.size == (rows[r.doc_id][1] or "").count("w") and r.source_size == sizes[r.source]
        assert abs(r.target - expected[r.source]) < 1e-6 * r.target + 1e-9
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 100, (s, taken[s], expected[s])
    assert sorted(found) == sorted(mix_sources(make_documents(rows, partitions=7)).collect())


def test_empty_and_wordless_tables(make_documents):
    assert mix_sources(make_documents([])).count() == 0
    assert [r.taken for r in mix_sources(make_documents([(1, None), (2, "")])).collect()] == [0, 0]
