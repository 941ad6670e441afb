"""Quality rules for documents: a table of thresholds compiled into Spark projections.

Every rule bounds one ratio or count of a text.  The measures are built from Spark's own
functions, so a document is judged where it is read, without a shuffle.  ``base_failed``
marks texts of fewer than 50 words and texts of which more than half the words lie in
three-word runs that occur again; ``kept`` also needs every rule of :data:`RULES` to hold.

Null texts count as empty and fail; rows without a doc_id are kept apart like any other;
documents pass or fail by their own text alone, so ties and repeated rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.native_text import SPACES, word_array

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, German, French and Spanish.  Texts in other languages show theirs
#: by using the same short words again and again.
STOP_WORDS = ("the", "of", "and", "to", "in", "that", "is", "der", "die", "und", "den", "das", "ist", "zu",
              "le", "la", "les", "et", "des", "est", "une", "de", "que", "el", "los", "y", "en", "una", "un")

#: Measure, smallest and largest value that a kept document may have (None: no bound).
RULES = (
    ("word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.2),
    ("upper_case_share", None, 0.5),
    ("stop_word_share", 0.01, None),
    ("repeated_line_share", None, 0.4),
)


def _count(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's class stand in ``text``."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def measures(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` in ``row``, and the counts and ratios of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(F.struct("*").alias("row"), text.alias("t"), word_array(text).alias("words"))
    # Three-word runs as integers: hash in the high bits, place in the low ones.  Once sorted,
    # equal runs are neighbours.
    counted = split.withColumns({
        "n_words": F.size("words").cast("long"),
        "places": F.expr("shiftleft(1L, 1 + cast(ceil(log2(size(words) + 1)) as int))"),
        "lines": F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")})
    runs = counted.withColumn("runs", F.expr("""sort_array(transform(
        if(n_words < 3, array(), sequence(0, cast(n_words as int) - 3)),
        i -> (xxhash64(words[i], words[i + 1], words[i + 2]) & -places) | i))"""))
    pairs = runs.withColumn("pairs", F.expr("""filter(
        if(size(runs) < 2, array(), sequence(1, size(runs) - 1)), i -> ((runs[i] ^ runs[i - 1]) & -places) = 0)"""))
    pairs = pairs.withColumn("pairs", F.expr("""transform(pairs,
        i -> array(cast(runs[i - 1] & (places - 1) as int), cast(runs[i] & (places - 1) as int)))"""))
    # Where different runs share a hash, the text's runs are sorted by their words instead.
    exact = pairs.withColumn("exact", F.expr("""sort_array(transform(
        if(exists(pairs, p -> words[p[0]] != words[p[1]] or words[p[0] + 1] != words[p[1] + 1]
            or words[p[0] + 2] != words[p[1] + 2]), sequence(0, cast(n_words as int) - 3), array()),
        i -> struct(struct(words[i], words[i + 1], words[i + 2]) as run, i as place)))"""))
    again = exact.withColumn("again", F.expr("""sort_array(flatten(if(size(exact) = 0, pairs, transform(
        filter(sequence(1, greatest(size(exact) - 1, 1)), i -> exact[i].run = exact[i - 1].run),
        i -> array(exact[i - 1].place, exact[i].place)))))"""))
    n_words = F.col("n_words")
    short = again.withColumn("short", F.expr(f"""transform(
        filter(words, w -> length(w) <= {max(map(len, STOP_WORDS))} and w rlike '^[\\\\p{{L}}\\\\p{{M}}]+$'), w -> lower(w))"""))
    stop_words = F.greatest(F.size(F.filter("short", lambda w: w.isin(*STOP_WORDS))),
                            F.size("short") - F.size(F.array_distinct("short")))
    word_chars = F.length(F.array_join("words", "")).cast("long")
    n_symbols = _count(F.col("t"), SYMBOLS)
    upper = _count(F.col("t"), "A-Z")
    return short.select(
        "row", "n_words", word_chars.alias("word_chars"), n_symbols.alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(again, (x, i) -> if(i < size(again) - 1,
            least(3L, cast(again[least(i + 1, size(again) - 1)] - x as long)), 3L)), 0L, (a, b) -> a + b)""").alias("n_repeat_words"),
        _ratio(word_chars, n_words).alias("word_length"),
        _ratio(n_symbols, n_words).alias("symbols_per_word"),
        _ratio(upper, upper + _count(F.col("t"), "a-z")).alias("upper_case_share"),
        _ratio(stop_words, n_words).alias("stop_word_share"),
        _ratio(F.size("lines") - F.size(F.array_distinct("lines")), F.size("lines")).alias("repeated_line_share"))


def verdict(rules=RULES) -> Column:
    """True where every rule holds."""
    holds = F.lit(True)
    for measure, low, high in rules:
        if low is not None:
            holds &= F.col(measure) >= low
        if high is not None:
            holds &= F.col(measure) <= high
    return holds


def judged(documents: DataFrame, rules=RULES) -> DataFrame:
    """:func:`measures` with ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = measures(documents).withColumns({"base_failed": failed, "kept": ~failed & verdict(rules)})
    # A filter on the verdict must not move below the steps above: it would work out the sorted
    # runs again for each of their elements.  Filters stay above an explode.
    return found.select("row", F.explode(F.array(F.struct(*found.columns[1:]))).alias("found")).select("row", "found.*")
