"""Token counts of documents without making their token ids.

The distinct words of a run of texts are counted in pieces once, the counts are joined to
each document's word frequencies, and summed.  Null texts count as empty, rows without a
doc_id are left out, repeated rows are counted each, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.llm.pieces import read_tokenizer, word_pieces
from shelfspark.llm.text_arrays import chunks, doc_texts, words


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: doc_id, n_bytes and n_tokens by the ``tokenizers`` library's file, without added tokens."""
    tokenizer = read_tokenizer(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(tokenizer)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = words(chunk, cut=True)
                number, frequency_of = pieces.numbers(chunk, found), found.row()
                pairs, frequency = np.unique(frequency_of << 32 | number, return_counts=True)
                tokens = np.bincount(pairs >> 32, frequency * pieces.size[pairs & 0xFFFFFFFF], len(chunk.offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(tokens)), pa.array(np.diff(chunk.offsets)),
                     pa.array(tokens.astype(np.int64))], names=["doc_id", "n_bytes", "n_tokens"])

    return doc_texts(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
