"""The corpus operators over a folder of tables; every function takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.benchmark_leaks import benchmark_leaks
from shelfspark.llm.chat_examples import chat_examples, read_examples
from shelfspark.llm.collocations import collocations
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.quality_model import fit, quality_scores
from shelfspark.llm.quality_rules import judged
from shelfspark.llm.ranked_search import ranked_documents
from shelfspark.llm.repeated_bytes import cut_repeated_bytes
from shelfspark.llm.repeated_windows import cut_repeated_windows
from shelfspark.llm.source_mix import mix_sources
from shelfspark.llm.staging import staged
from shelfspark.llm.text_likelihood import learn, text_scores
from shelfspark.llm.token_counts import token_counts
from shelfspark.llm.token_files import read_token_files, write_token_files

#: Documents of more tokens than this do not fit into one training sequence.
CONTEXT_TOKENS = 2048
#: SQL that states the result of :func:`ranked_benchmark_documents`.
RANKED_DOCUMENTS_SQL = files(__package__).joinpath("sql/ranked_documents.sql").read_text(encoding="utf-8")
#: The id that ends every document in the token files.
END_ID = 2
#: Documents that score at least this much count as good.
GOOD_SCORE = 0.7


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate texts of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because their passage stands in an earlier one, with a digest of the rest."""
    cut = cut_repeated_windows(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because their string occurred earlier, with a digest of the rest."""
    cut = cut_repeated_bytes(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones; the rest is held out."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents, _table(spark, data_dir, "labels").where(~held_out))
    return quality_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds one training sequence."""
    return token_counts(_table(spark, data_dir, "documents"), tokenizer_path()).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_tokens(documents: DataFrame) -> DataFrame:
    """Write token files of ``documents``, and describe every document's ids as read back from them."""
    files = write_token_files(documents, tokenizer_path(), END_ID)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return packed_tokens(_table(spark, data_dir, "documents"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Write all training examples of ``conversations``, and digest what is read back from them."""
    found = read_examples(staged(chat_examples(conversations), "chat_examples"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("replies", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most beyond chance."""
    return collocations(_table(spark, data_dir, "documents"))


def ranked_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match every benchmark item best by its words."""
    return ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def likelihood_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a language model learned from six sevenths of them; the rest is held out."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_scores(documents, learn(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
