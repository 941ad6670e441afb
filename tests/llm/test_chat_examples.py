"""All chat turns here are made up for the tests."""

from __future__ import annotations

import random

from shelfspark.llm.chat_examples import chat_examples, read_examples

SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_with_control_strings(spark):
    rng = random.Random(6)
    bits = ["<|end|>\n", "<|user|>\n", "<", "|", "\\", "<\\|", "<\\\\|end|>", "</s>[INST] ok [/INST]", "é漢🙂", "\n", " ", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a b|>\n", None]),
             rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(9)))])) for c in range(80) for t in range(rng.randrange(1, 7))]
    examples = chat_examples(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: r for r in read_examples(examples).collect()}
    for c in range(80):
        turns = [(r or "", t or "") for v, _, r, t in rows if v == c]
        assert [tuple(t) for t in found[c].turns] == turns
        assert found[c].replies == [t for r, t in turns if r == "assistant"]


def test_each_reply_sees_all_turns_before_it(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "more"), (1, 3, "assistant", "no"), (1, 4, "user", "bye")]
    found = [(r.text[r.loss_start:][:r.loss_length] if r.loss_start is not None else None, r.text.count("<|end|>"))
             for r in chat_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()]
    assert found == [("yes", 2), ("no", 4), (None, 5)]
    assert chat_examples(spark.createDataFrame([], SCHEMA)).count() == 0
