"""From raw documents to packed token files: filter, deduplicate, decontaminate, mix, tokenise.

Every stage takes ``(spark, docs, data_dir)`` and returns a table; :func:`run` writes each
one below ``spark.checkpoint.dir`` and reads it again for the next.  All stages but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.benchmark_leaks import benchmark_leaks
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.quality_rules import judged
from shelfspark.llm.runs import packed_tokens
from shelfspark.llm.source_mix import mix_sources
from shelfspark.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(docs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    leaks = staged(benchmark_leaks(docs, benchmark), "leaks").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes its words, to the nearest whole number."""
    times = F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    copies = mix_sources(docs).groupBy("doc_id").agg(times.alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(copies, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the packed token files."""
    return packed_tokens(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean),
    ("source mix", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
