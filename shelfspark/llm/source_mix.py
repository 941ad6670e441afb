"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of ``BLOCK_WORDS`` words (the last block of a source also
takes the words left over).  Slot i looks at the point
i * golden ratio modulo 1, which falls into one source's share of [0, 1).  Such points fill
every stretch of the sequence evenly, so any part of the mix holds the sources in their
target proportions, not only the whole.  Within a source the slots are ranked, and rank r
takes block r of the source's shuffled documents, starting over at the end.

Targets share the words of all sources by weight; none exceeds ``MAX_REPEATS`` times its
source, and what is cut off is shared by weight among the others until none is above.

Everything is a join, a grouped sum or a window.  Running sums over a source are taken in
two steps, within hashed parts and over the parts, so a source may hold most of the rows.

Null texts and texts without words have size 0 and are never taken; a null source is a
source of its own; rows without a doc_id are left out; reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.llm.native_text import word_array
from shelfspark.llm.staging import staged

BLOCK_WORDS = 32
MAX_REPEATS = 3
#: Parts into which the documents of a source are hashed, and slots in one part of the schedule.
PARTS, PART_SLOTS = 4096, 1 << 16
_CELLS = 4096
_GOLDEN = 0.6180339887498949


def _running(df: DataFrame, value: Column, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over a source's earlier rows by ``part`` and ``order``."""
    df = df.withColumn("value", value)
    sums = df.groupBy("source_no", "part").agg(F.sum("value").alias("part_sum"))
    ahead = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "part", F.coalesce(F.sum("part_sum").over(ahead), F.lit(0)).alias("ahead"))
    inner = Window.partitionBy("source_no", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("inner", F.coalesce(F.sum("value").over(inner), F.lit(0)))
            .join(sums, ["source_no", "part"]).withColumn("before", F.col("inner") + F.col("ahead"))
            .drop("value", "inner", "ahead"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: source, source_no, source_size, target, its blocks and slots, and its share [low, high) of the points.

    Sources in order of their code points, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("source_no", number).withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
    # Sources reach their bound in order of bound per weight; the level at which the others share is the largest left.
    bound = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(bound / F.col("weight"), "source_no")
    ahead, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(ahead), F.lit(0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    sources = sources.withColumn("target", F.least(bound.cast("double"), F.col("level") * F.col("weight")))
    blocks = F.when(F.col("source_size") > 0, F.greatest(F.floor(F.col("source_size") / BLOCK_WORDS), F.lit(1))).otherwise(0)
    slots = F.when(blocks > 0, F.col("target") * blocks / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    sources = sources.withColumns({"blocks": blocks, "slots": slots})
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("slots").over(upto) / F.greatest(F.sum("slots").over(everything), F.lit(1e-9))
    return (sources.withColumn("high", high)
            .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", "blocks", "slots", "low", "high"))


def schedule(sources: DataFrame) -> DataFrame:
    """One row per slot: slot, source_no and block (number of the source's block it takes)."""
    slots = math.ceil(sources.agg(F.sum("slots")).first()[0] or 0)
    point = F.pmod((F.col("id") + 0.5) * F.lit(_GOLDEN), F.lit(1.0))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    cells = sources.where("high > low").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    dealt = points.join(cells, "cell").where("point >= low and point < high")
    dealt = dealt.select("slot", "source_no", "blocks", F.floor(F.col("slot") / PART_SLOTS).alias("part"))
    ranked = _running(dealt, F.lit(1), ["slot"]).where(F.col("before") < MAX_REPEATS * F.col("blocks"))
    return ranked.select("slot", "source_no", (F.col("before") % F.col("blocks")).alias("block"))


def mix_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size in words, source, source_size, target of its source, and taken words."""
    sizes = staged(documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.size(word_array(F.col("text"))).cast("long").alias("size")), "document_sizes")
    sources = staged(source_targets(sizes), "source_targets")
    uses = schedule(sources).groupBy("source_no", "block").agg(F.count("*").alias("uses"))

    shuffled = sizes.join(sources, F.col("size").isNotNull() & sizes.source.eqNullSafe(sources.source)).select(
        "doc_id", "size", sizes.source, "source_no", "source_size", "target", "blocks", F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    placed = _running(shuffled.withColumn("part", F.pmod("draw", F.lit(PARTS))), F.col("size"), ["draw", "doc_id", "size"])
    end = F.col("before") + F.col("size")
    last = F.col("blocks") - 1
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.least(F.floor(F.col("before") / BLOCK_WORDS), last), F.least(F.floor((end - 1) / BLOCK_WORDS), last)))))
    block_end = F.when(F.col("block") == last, F.col("source_size")).otherwise((F.col("block") + 1) * BLOCK_WORDS)
    words = F.least(end, block_end) - F.greatest("before", F.col("block") * BLOCK_WORDS)
    taken = F.sum(words * F.coalesce("uses", F.lit(0)))
    return (pieces.join(uses, ["source_no", "block"], "left")
            .groupBy("doc_id", "size", "source", "source_size", "target", "before", "part")
            .agg(F.coalesce(taken, F.lit(0)).cast("long").alias("taken")).drop("before", "part"))
