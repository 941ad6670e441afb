"""Ranked lexical search: the best documents for every item of a query table.

Terms are runs of letters and digits (all characters beyond ASCII count as such), A-Z in lower
case.  A term weighs more the fewer documents hold it.  In a document it counts by how often it
occurs, levelling off, and less in a long document::

    w     = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    m     = 50 + 50 n N div L
    score = sum over the item's terms of  w * (10^9 tf div (1000 tf + 20 m))

with N documents that have terms, L terms in all, n of them in the document, df documents with
the term, and tf its occurrences in the document.  All but the logarithm is in whole numbers.

1. Each document becomes a sparse vector over the terms that any item has.
2. N, L and df are counted over all documents.
3. Each task builds ball trees over its documents and searches them for all items
   (:mod:`shelfspark.llm.ball_tree`).  What it has found so far bounds the search in its next
   tree.  Only the best of each task are shuffled.

Items are searched in blocks of bounded size, and the documents are read once per block.  Rows
with equal item_id are one item with the terms of all of them.  Null texts have no terms, rows
without a doc_id or item_id are left out, documents that repeat a doc_id are listed each, and
other columns are ignored.  A text of any length is read whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.ball_tree import BallTree, Best, Sparse
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import Chunk, Words, chunks, doc_texts, words

LISTED = 50
#: Bytes of item texts that are searched for in one pass over the documents.
BLOCK_BYTES = 1 << 20
#: Documents, and their terms, in one tree.
TREE_ROWS, TREE_TERMS = 8192, 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _terms(chunk: Chunk) -> Words:
    return words(Chunk(chunk.first, _FOLD[chunk.data], chunk.offsets))


def _vectors(vocabulary: np.ndarray):
    """Per document: doc_id, its number of terms, and the places in ``vocabulary`` it holds with their frequencies."""
    likely = np.zeros(1 << 20, bool)
    likely[vocabulary >> np.uint64(44)] = True

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = _terms(chunk)
                at = np.flatnonzero(likely[found.hash >> np.uint64(44)])
                place = np.minimum(np.searchsorted(vocabulary, found.hash[at]), len(vocabulary) - 1)
                right = vocabulary[place] == found.hash[at]
                pairs, tf = np.unique(found.row()[at[right]] << 32 | place[right], return_counts=True)
                n = np.diff(found.first)
                ends = np.searchsorted(pairs >> 32, np.arange(len(n) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(n)), pa.array(n),
                     pa.ListArray.from_arrays(ends, (pairs & 0xFFFFFFFF).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, tf)], names=["doc_id", "n", "terms", "tf"])
    return read


def _searched(items: list[int], queries: Sparse, weight: np.ndarray, n_docs: int, n_terms: int, listed: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(listed) for _ in items]
        for batch in batches:
            docs, n = batch.column("doc_id").to_numpy(), batch.column("n").to_pylist()
            terms, tf = batch.column("terms"), batch.column("tf")
            ends = terms.offsets.to_numpy().astype(np.int64)
            at = 0
            while at < len(docs):
                to = min(at + TREE_ROWS, max(at + 1, int(np.searchsorted(ends, ends[at] + TREE_TERMS, "right")) - 1), len(docs))
                inner = slice(int(ends[at]), int(ends[to]))
                often = tf.values.to_numpy()[inner]
                size = np.diff(ends[at:to + 1])
                # Whole numbers of any size, in case the corpus has very many terms.
                length = np.repeat(np.array([50 + 50 * k * n_docs // n_terms for k in n[at:to]], np.int64), size)
                some = size > 0
                if some.any():
                    rows = Sparse(terms.values.to_numpy()[inner], 10 ** 9 * often // (1000 * often + 20 * length),
                                  np.append(0, np.cumsum(size[some])))
                    BallTree(rows, docs[at:to][some], weight, queries).search(best)
                at = to
        found = [len(b.names) for b in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(items, np.int64), found)), pa.array(np.concatenate([b.names for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], names=["item_id", "doc_id", "score"])
    return search


def _item_terms(block: pa.Table) -> tuple[list[int], np.ndarray, Sparse]:
    """Items that have terms, the sorted hashes of all their terms, and each item's terms as places among those."""
    ids, terms = block.column("item_id").to_numpy(), []
    for chunk in chunks(block.column("text")):
        found = _terms(chunk)
        terms.append((ids[found.row() + chunk.first], found.hash))
    item, term = (np.concatenate(x) for x in zip(*terms)) if terms else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    vocabulary, place = np.unique(term, return_inverse=True)
    items, number = np.unique(item, return_inverse=True)
    pairs = np.unique(number << 32 | place)
    first = np.searchsorted(pairs >> 32, np.arange(len(items) + 1))
    return items.tolist(), vocabulary, Sparse(pairs & 0xFFFFFFFF, pairs[:0], first)


def ranked_documents(documents: DataFrame, items: DataFrame, listed: int = LISTED) -> DataFrame:
    """The ``listed`` highest-scoring documents of every item (item_id, text): item_id, rank, doc_id, score.

    Scores are above 0, equal ones by ascending doc_id, and ranks start at 1.  An item without terms has no rows.
    """
    texts = doc_texts(documents)
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    out = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for b in range(blocks):
        ids, vocabulary, queries = _item_terms(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toArrow())
        if not ids:
            continue
        vectors = staged(texts.mapInArrow(_vectors(vocabulary), "doc_id long, n long, terms array<int>, tf array<long>"), "term_vectors")
        n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        out = out.union(vectors.mapInArrow(_searched(ids, queries, weight, n_docs, n_terms, listed), out.schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).select("item_id", "rank", "doc_id", "score")
