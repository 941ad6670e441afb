from __future__ import annotations

import random
import re

from shelfspark.llm.repeated_windows import cut_repeated_windows
from tests.llm.conftest import sentence


def brute_force(rows, n=13):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - n + 1):
            first.setdefault(tuple(words[d][i:i + n]), d)
    out = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - n + 1) if first[tuple(w[i:i + n])] < d for j in range(i, i + n)}
        out[d] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def test_equals_looking_up_every_window(make_documents, odd_rows):
    rng = random.Random(7)
    shared = [sentence(rng, n) for n in (12, 13, 14, 26, 90)]
    rows = list(odd_rows)
    for d in range(60):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += sentence(rng, rng.randrange(30), 8 if d % 7 == 0 else 4000) + rng.choice(shared)
        rows.append((d, rng.choice([" ", "\n", "\t "]).join(parts)))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut_repeated_windows(make_documents(rows)).collect()}
    assert found == brute_force(rows)
    assert sum(r[1] for r in found.values()) > 1000


def test_repeated_ids_are_one_document_and_empty_table(make_documents):
    text = " ".join(f"t{i}" for i in range(20))
    found = cut_repeated_windows(make_documents([(3, text), (3, text), (4, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(3, 0), (3, 0), (4, 20)]
    assert cut_repeated_windows(make_documents([])).count() == 0
