from __future__ import annotations

import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import text_likelihood
from shelfspark.llm.maxent import Maxent, Places, tokens
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import chunks
from shelfspark.llm.text_likelihood import learn, text_scores


def split(text):
    return re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</end>"]


def chained(rng, n):
    """Made-up text in which every word leaves few choices for the next one."""
    word, out = rng.randrange(60), []
    for _ in range(n):
        out.append(f"W{word}" if rng.random() < 0.97 else f"rare{rng.randrange(10 ** 6)}")
        word = (word * 7 + rng.randrange(3)) % 60
    return " ".join(out)


def test_counts_and_baseline_equal_counting(make_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(text_likelihood, "HELD_WORDS", 40)
    rng = random.Random(8)
    rows = [(i, chained(rng, rng.choice([3, 200]))) for i in range(150)] + odd_rows
    training = [r for r in rows if r[0] % 3]
    count = Counter(w for _, text in training for w in split(text))
    total = sum(count.values())
    found = text_scores(make_documents(rows + [(None, "x")]), learn(make_documents(training))).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        expected = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert r.base_score == pytest.approx(expected, rel=1e-9)
        assert r.score < 0


def test_context_makes_held_out_texts_likelier(make_documents):
    rng = random.Random(9)
    learned = learn(make_documents([(i, chained(rng, 2000)) for i in range(150)]))
    found = text_scores(make_documents([(i, chained(rng, 500)) for i in range(20)]), learned).collect()
    gain = sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found)
    assert gain > 0.4, gain
    assert all(r.score > r.base_score for r in found)


def test_probabilities_add_up_to_one(make_documents):
    rng = random.Random(10)
    texts = [chained(rng, 3000) for _ in range(12)]
    learned = learn(make_documents(list(enumerate(texts))))
    count = Counter(w for text in texts for w in split(text))
    # Every known word, and one unknown one, after the same two words.
    tried = [w for w in count if w != "</end>"] + ["never-seen"]
    scored = text_scores(make_documents([(i, f"w3 w21 {w}") for i, w in enumerate(tried)] + [(-1, "w3 w21")]), learned)
    score = {r.doc_id: r.score for r in scored.collect()}
    [found] = [tokens(c) for c in chunks(pa.array(["w3 w21"] + [f"w3 w21 {w}" for w in tried]))]
    logs, _ = learned.maxent.log_probabilities(found)
    ends = np.flatnonzero(np.diff(found.row, append=-1))
    last = dict(zip(range(-1, len(tried)), (logs[ends] / math.log(10)).tolist()))
    before = score[-1] - last[-1]
    total = 10 ** last[-1] + sum(10 ** (score[i] - last[i] - before) for i in range(len(tried)))
    assert total == pytest.approx(1, abs=1e-3)


def test_empty_tables(make_documents):
    learned = learn(make_documents([]))
    assert [(r.n_tokens, r.n_known, r.base_score, round(r.score, 6)) for r in text_scores(
        make_documents([(1, "a b")]), learned).collect()] == [(3, 0, 0.0, 0.0)]
    assert text_scores(make_documents([]), learned).count() == 0


def test_untrained_model_equals_frequencies():
    model = Maxent(np.array([5, 3, 9], np.uint64), np.array([6, 3, 1]), 10)
    [found] = [tokens(c) for c in chunks(pa.array(["one two"]))]
    logs, rest = model.log_probabilities(found._replace(hash=np.array([5, 9, 77], np.uint64)))
    assert np.exp(logs) == pytest.approx([0.3, 0.05, 0.5], abs=1e-5) and rest.tolist() == [False, False, True]


def test_context_tells_rare_words_apart(make_documents, monkeypatch):
    """Made-up pairs of words, each too rare for a place among the most frequent ones."""
    monkeypatch.setattr(text_likelihood, "HELD_WORDS", 2000)  # the counts of some words are joined
    rng = random.Random(11)

    def pairs(n):
        return " ".join(f"first{k} second{k}" for k in (rng.randrange(1500) for _ in range(n)))

    frequent = " ".join(f"frequent{k}" for k in range(960))
    learned = learn(make_documents([(i, " ".join([pairs(3000), *[frequent] * 5])) for i in range(60)]))
    tried = range(0, 1500, 5)
    rows = [(k, f"first{k} second{k}") for k in tried] + [(k + 10_000, f"first{k} second{(k + 700) % 1500}") for k in tried]
    score = {r.doc_id: r.score for r in text_scores(make_documents(rows), learned).collect()}
    gain = sum(score[k] - score[k + 10_000] for k in tried) / len(tried)
    assert gain > 0.5, gain


def test_a_model_sent_to_another_process_learns_without_conversions():
    model = pickle.loads(pickle.dumps(Maxent(np.array([5, 3, 9], np.uint64), np.array([6, 3, 1]), 10, np.ones(4))))
    for part in (*model._layers(), model.halves()):
        assert part.gradient.dtype is np.dtype(np.float32)


@pytest.mark.parametrize("least, most_reports", [(1 << 20, 1), (50, 40)])
def test_small_partitions_share_a_report(make_documents, monkeypatch, least, most_reports):
    reports = []

    def kept(df, purpose):
        table = staged(df, purpose)
        if purpose == "model_moves":
            reports.append(max(r.tasks for r in table.select("tasks").collect()))
        return table

    monkeypatch.setattr(text_likelihood, "staged", kept)
    monkeypatch.setattr(text_likelihood, "LEARNED_TOKENS", least, raising=False)
    rng = random.Random(12)
    learn(make_documents([(i, chained(rng, 20)) for i in range(400)]).repartition(40))
    assert len(reports) == text_likelihood.ROUNDS
    assert all(most_reports // 2 <= n <= most_reports for n in reports), reports


def test_places_equal_a_plain_search():
    rng = np.random.default_rng(13)
    crowded = np.arange(500, 900, 3, dtype=np.uint64)  # equal first bits
    for keys in (crowded[:0], crowded[:1], np.unique(np.concatenate([crowded, rng.integers(0, 1 << 64, 300, np.uint64)]))):
        tried = np.concatenate([keys, crowded + np.uint64(1), rng.integers(0, 1 << 64, 200, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)])
        at, found = Places(keys).find(tried)
        assert found.tolist() == np.isin(tried, keys).tolist()
        assert (keys[at[found]] == tried[found]).all()
