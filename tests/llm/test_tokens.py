from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shelfspark.llm import token_files
from shelfspark.llm.token_counts import token_counts
from shelfspark.llm.token_files import pack, read_token_files, unpack, write_token_files

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    bits = ["The", "unbelievable", "don't", "WE'LL", "42", "<|endoftext|>", "<|startoftext|>", "x<|endoftext|>y", "İΣΑΣ", "é", "漢字", "🙂",
            " ", " ", "\x1c", "--", "Straße", "'s", "́"]
    odd = [(900, None), (901, ""), (902, " \n\t"), (903, "z" * 3000), (904, "a\x00b")]
    return odd + [(d, "".join(rng.choice(bits) + rng.choice([" ", "\n", "", "  ", "\t"]) for _ in range(rng.randrange(80)))) for d in range(150)]


def test_counts_equal_the_library(make_documents, rows, tokenizer_file):
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(make_documents(rows), tokenizer_file).collect()}
    assert found == {d: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in rows}


def test_files_give_back_all_ids_in_order(make_documents, rows, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 700)
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    found = sorted(read_token_files(write_token_files(make_documents(rows), tokenizer_file, 2)).collect())
    start = 0
    for r, (d, t) in zip(found, sorted(rows), strict=True):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (d, start, len(ids), ids)
        start += len(ids)
    assert read_token_files(write_token_files(make_documents([]), tokenizer_file, 2)).count() == 0


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 5000):
        for high in (1, 2, 300, 2 ** 31 - 1):
            ids = rng.integers(0, high, n).astype(np.uint32)
            ids[::50] = rng.integers(0, 2 ** 31 - 1, len(ids[::50]))
            cells = pack(ids)
            assert (unpack(n, **cells) == ids).all()
    assert len(pack(np.arange(256, dtype=np.uint32) % 4 + 70000)["packed"]) == 64


def test_words_cut_before_punctuation_keep_their_ids(spark, tokenizer_file):
    texts = ["it's, a.b 3.14% x... O'Neil's! (see) A&B;c", "<|endoftext|>. end<|endoftext|>, <|endoftext.|>",
             "é. café, ΟΔΟΣ. é! a.́b …. ).(", "2026-05-01: $5.00?!", ".,", ""]
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts(documents, tokenizer_file).collect()}
    assert got == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_tokenizers_that_join_words_are_refused(make_documents, tokenizer_file):
    with pytest.raises(ValueError, match="cannot be encoded apart"):
        token_counts(make_documents([(1, "a b")]), tokenizer_file.replace("word_bpe_49k", "byte_bpe_50k"))
