"""Column expressions for words, in Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that ends a word: 0x09-0x0D and 0x20.
SPACES = "\t\n\x0b\x0c\r "


def word_array(text: Column) -> Column:
    """The runs of characters other than SPACES; empty for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\t-\\r ]+"))
