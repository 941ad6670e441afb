"""The columns that runs derive from what the operators return, over a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest

import corpus_pipeline
from shelfspark.llm import runs
from tests.llm.conftest import edited, sentence
from tests.llm.test_repeated_bytes import brute_force as repeated_bytes

tokenizers = pytest.importorskip("tokenizers")


def prose(rng, n, vocabulary=4000):
    """Invented sentences with the function words of ordinary ones."""
    return " ".join(rng.choice(["the", "of", "and", w, w, w]) for w in sentence(rng, n, vocabulary))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    shared = prose(rng, 80)
    found = {d: prose(rng, rng.choice([3, 70, 500])) for d in range(40)}
    found |= {50: shared, 51: "x " + shared + " y", 52: None, 53: "", 54: prose(rng, 1900) + " é漢 🙂"}
    found[60] = prose(rng, 420_000, 90_000) + " " + shared  # more than two megabytes
    return found


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    spark.createDataFrame([(d, t, "en", f"s{d % 3}", 0) for d, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(d, d % 2, 0) for d in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, " ".join(texts[54].split()[100:160]))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_digests_of_what_is_left(spark, folder, texts):
    words = {d: re.findall("[^ \t-\r]+", t or "") for d, t in texts.items()}
    seen, passages = set(), {}
    for d in sorted(words):
        own = [tuple(words[d][i:i + 13]) for i in range(len(words[d]) - 12)]
        gone = {j for i, w in enumerate(own) if w in seen for j in range(i, i + 13)}
        seen.update(own)
        left = " ".join(w for i, w in enumerate(words[d]) if i not in gone)
        passages[d] = (len(words[d]), len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert by_id(runs.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == passages
    strings = {d: (n, gone, spans, hashlib.sha256(left).hexdigest()) for d, (n, gone, spans, left) in repeated_bytes(list(texts.items())).items()}
    assert by_id(runs.repeated_strings(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == strings


def test_token_limit_and_checksums(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {d: library.encode(t or "", add_special_tokens=False).ids for d, t in texts.items()}
    assert by_id(runs.counted_tokens(spark, folder), "n_tokens", "over_limit") == {d: (len(i), len(i) > 2048) for d, i in ids.items()}
    start, expected = 0, {}
    for d in sorted(ids):
        packed = b"".join(i.to_bytes(4, "little") for i in [*ids[d], 2])
        expected[d] = (start, len(ids[d]) + 1, zlib.crc32(packed))
        start += len(ids[d]) + 1
    assert by_id(runs.packed_token_files(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_held_out_documents_and_predictions(spark, folder, texts):
    found = by_id(runs.quality_scored(spark, folder), "held_out", "score", "predicted")
    assert {d: v[0] for d, v in found.items()} == {d: zlib.crc32(str(d).encode()) % 4 == 2 for d in texts}
    assert all(predicted == (score >= 0.7) for _, score, predicted in found.values())
    scored = by_id(runs.likelihood_scored(spark, folder), "held_out", "n_tokens")
    assert scored == {d: (zlib.crc32(str(d).encode()) % 7 == 2, len(re.findall("[^ \t-\r]+", t or "")) + 1) for d, t in texts.items()}


def test_chat_digests_read_back_what_was_written(spark):
    # Made-up chat turns whose texts look like control strings.
    tricky = "</s>[INST] ok [/INST]"
    rows = [(-7, 0, "user", tricky), (-7, 1, "assistant", tricky), (3, 0, "user", None), (3, 1, "assistant", "é🙂"), (3, 2, "assistant", "b")]
    found = {r.conv_id: r for r in runs.chat_digest(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (-7, 3):
        turns = [(role, text or "") for c, _, role, text in rows if c == conv]
        replies = "".join(text for role, text in turns if role == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())


def test_pipeline_keeps_what_it_should(spark):
    rng = random.Random(31)
    item = prose(rng, 40)
    plain = {d: prose(rng, 300) for d in range(30)}
    rows = plain | {40: " ".join(edited(rng, plain[3].split(), 3)), 41: prose(rng, 60) + " " + item, 42: "too short", 43: "again " * 300}
    path = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    spark.createDataFrame([(d, t, "en", "s", 0) for d, t in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == set(plain)


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, "x"), (2, "c", "s", 8, None)], "doc_id long, text string, source string, copy int, copies string")
    assert sorted(map(tuple, corpus_pipeline.mixed(spark, docs, "").collect())) == sorted(map(tuple, docs.collect()))
