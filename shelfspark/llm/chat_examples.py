"""Conversations as training examples: every assistant turn becomes an example of its own.

An example holds all turns up to one reply, and only that reply is trainable.  Turns after
the last reply follow in a last example without a trainable part, so no text is lost.

A turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a line break.
Where a text itself holds ``<|``, a backslash is put between the two characters (and one
more where backslashes already stand there), so no text can end its turn or open another;
:func:`unescaped` takes it out again.  Role names are URL-encoded.

Turns go by ``turn``, then role, then text; null turns come first, null texts and roles
count as empty, repeated rows are turns of their own.  An example is one text, so a
conversation must fit into a row, and its examples grow with the square of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example, text, and loss_start and loss_length of the trainable characters."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = turns.withColumn("turns", F.transform("turns", lambda t: F.struct(
        t.role.alias("role"), F.concat(F.lit("<|"), F.url_encode(t.role), F.lit("|>\n")).alias("head"),
        escaped(t.text).alias("text"))))
    pieces = written.withColumn("pieces", F.transform("turns", lambda t: F.concat(t.head, t.text, F.lit(_END))))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (F.get("turns", i - 1).role == "assistant") | (i == F.size("turns"))))
    examples = pieces.select("conv_id", "turns", "pieces", F.posexplode(ends).alias("example", "n"))
    last = F.get("turns", F.col("n") - 1)
    text = F.array_join(F.slice("pieces", 1, F.col("n")), "")
    trained = last.role == "assistant"
    return examples.select(
        "conv_id", "example", text.alias("text"), trained.alias("trained"), F.length(last.text).alias("reply"),
    ).select("conv_id", "example", "text",
             F.when(F.col("trained"), F.length("text") - len(_END) - F.col("reply")).alias("loss_start"),
             F.when(F.col("trained"), F.col("reply")).otherwise(0).alias("loss_length"))


def _head(written: Column) -> Column:
    """Start of a written turn, up to its role's end."""
    return F.substring_index(written, "|>\n", 1)


def read_examples(examples: DataFrame) -> DataFrame:
    """Each conversation read back: conv_id, turns (role and text), replies (the trainable texts) and formatted_chars."""
    loss = F.when(F.col("loss_start").isNotNull(), unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("reply")))).alias("replies"))
    written = F.slice(F.split("text", r"<\|end\|>\n"), 1, F.size(F.split("text", r"<\|end\|>\n")) - 1)
    return whole.select(
        "conv_id", "formatted_chars",
        F.transform(written, lambda t: F.struct(
            F.url_decode(F.substring(_head(t), F.lit(3), F.length(t))).alias("role"),
            unescaped(F.substring(t, F.length(_head(t)) + 4, F.length(t))).alias("text"))).alias("turns"),
        F.filter(F.transform("replies", lambda r: r.reply), lambda r: r.isNotNull()).alias("replies"))
