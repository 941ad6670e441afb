from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from shelfspark.llm.collocations import collocations
from shelfspark.llm.word_index import WordIndex, transform

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def brute_force(rows, fewest, listed):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                count.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    frequent = {p: f for p, f in count.items() if f >= fewest and len(p) > 2}
    out = []
    for lang in {p[0] for p in frequent}:
        found = []
        for (of, *words), a in frequent.items():
            if of != lang or any(len(q) > len(words) + 1 and f >= a and q[0] == lang and any(
                    q[i:i + len(words)] == tuple(words) for i in range(1, len(q))) for q, f in frequent.items()):
                continue
            cuts = [(1000 * a * total[lang] // (count[(lang, *words[:k])] * count[(lang, *words[k:])]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(words).encode(), count[(lang, *words[:k])], count[(lang, *words[k:])]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:listed], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def invented(rng, n):
    fixed = ["New York city hall", "von a nach b und zurück", "as well as", "é ñ 漢字", "to be or not"]
    out = []
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(1, 60)):
            words.append(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(["the", "The", "of", "a", "x1", "b\x1cc", "y."]))
        out.append((rng.choice([" ", "  ", "\t", ", ", "\n"]).join(words), rng.choice(["en", "de", None, ""])))
    return out


def test_equals_counting_every_phrase(spark):
    rng = random.Random(3)
    rows = invented(rng, 300) + [(None, "en"), ("", "en"), (" \t.", None), ("same same " * 300, "de"), ("a " * 5000, "en")]
    table = spark.createDataFrame([(t, lang, "x", i % 3) for i, (t, lang) in enumerate(rows)],
                                  "text string, lang string, phrase string, n int").repartition(5)
    for fewest, listed in ((20, 1000), (60, 7)):
        found = collocations(table, fewest, listed).select(*COLUMNS).collect()
        expected = brute_force(rows, fewest, listed)
        assert len(expected) > 10
        assert sorted(map(tuple, found)) == expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_index_finds_every_phrase_and_its_count():
    rng = np.random.default_rng(2)
    sequence = rng.integers(0, 4, 3000).astype(np.int32)
    sequence[0] = 0
    index = WordIndex(transform(sequence))
    found, interval = index.single(np.ones(4, bool))
    for length in range(1, 6):
        if length > 1:
            found, interval = index.longer(interval, length)
        text = sequence.tolist()
        expected = Counter(tuple(text[i:i + length]) for i in range(len(text) - length + 1) if 0 not in text[i:i + length])
        assert dict(zip(map(tuple, found.words.T.tolist()), found.count.tolist())) == expected
