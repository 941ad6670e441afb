from __future__ import annotations

import random

from shelfspark.llm import repeated_bytes as module
from shelfspark.llm.repeated_bytes import cut_repeated_bytes
from tests.llm.conftest import sentence


def brute_force(rows, n=100):
    texts = {d: (t or "").encode() for d, t in rows}
    seen, out = set(), {}
    for d in sorted(texts):
        t, gone = texts[d], set()
        for i in range(len(t) - n + 1):
            if t[i:i + n] in seen:
                gone.update(range(i, i + n))
            seen.add(t[i:i + n])
        spans = sum(i - 1 not in gone for i in gone)
        out[d] = (len(t), len(gone), spans, bytes(c for i, c in enumerate(t) if i not in gone))
    return out


def test_equals_looking_up_every_string(make_documents, odd_rows):
    rng = random.Random(11)
    shared = [" ".join(sentence(rng, n)) for n in (14, 20, 60, 300)] + ["é漢" * 40, "z" * 130, "ab " * 70, "q" * 99]
    rows = list(odd_rows)
    for d in range(70):
        text = ""
        for _ in range(rng.randrange(4)):
            piece = rng.choice(shared)
            cut = rng.randrange(40)
            text += " ".join(sentence(rng, rng.randrange(30))) + piece[cut:len(piece) - rng.randrange(20)]
        rows.append((d, text))
    rows += [(200, shared[3]), (201, shared[3]), (202, shared[3] + "!")]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_bytes(make_documents(rows)).collect()}
    expected = brute_force(rows)
    assert {d: v for d, v in found.items() if v != expected[d]} == {}
    assert found.keys() == expected.keys()


def test_repeated_ids_are_one_document_and_empty_table(make_documents):
    text = "".join(f"{i:03d}" for i in range(50))
    found = cut_repeated_bytes(make_documents([(3, text), (3, text), (4, text), (None, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(3, 0), (3, 0), (4, 150)]
    assert cut_repeated_bytes(make_documents([])).count() == 0


def test_a_frequent_line_is_spread_over_shards(make_documents, monkeypatch):
    rng = random.Random(5)
    line = " ".join(sentence(rng, 40))[:95]
    rows = [(d, " ".join(sentence(rng, 25)) + line + " ".join(sentence(rng, 25))) for d in range(1500)]
    tables, staged = {}, module.staged
    monkeypatch.setattr(module, "staged", lambda df, purpose: tables.setdefault(purpose, staged(df, purpose)))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_bytes(make_documents(rows)).collect()}
    assert found == brute_force(rows)
    compared = tables["fragments"].where("shard is not null").groupBy("shard").count().collect()
    assert max((r["count"] for r in compared), default=0) < 500


def test_a_frequent_line_that_the_sample_misses(make_documents, monkeypatch):
    rng = random.Random(6)
    line = " ".join(sentence(rng, 40))[:95]
    rows = [(d, " ".join(sentence(rng, 25)) + line + " ".join(sentence(rng, 25))) for d in range(600)]
    passes, staged = [], module.staged
    monkeypatch.setattr(module, "staged", lambda df, purpose: passes.append(purpose) or staged(df, purpose))
    found = cut_repeated_bytes(make_documents(rows), sample_bytes=500, crowded_bytes=20_000)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == brute_force(rows)
    assert passes.count("fragments") > 1
