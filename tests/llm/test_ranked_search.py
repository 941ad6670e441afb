from __future__ import annotations

import random

import duckdb
import numpy as np

from shelfspark.llm.ball_tree import BallTree, Best, Sparse
from shelfspark.llm.ranked_search import ranked_documents
from shelfspark.llm.runs import RANKED_DOCUMENTS_SQL, ranked_benchmark_documents


def by_sql(**tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return sorted(connection.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_equals_scoring_every_pair(spark, make_documents, odd_rows):
    rng = random.Random(4)
    word = lambda: rng.choice(["Zürich", "x"]) if rng.random() < 0.1 else f"w{int(rng.paretovariate(0.7)) % 900}"
    rows = [(i, " ".join(word() for _ in range(rng.choice([2, 30, 400])))) for i in range(400)]
    documents = make_documents(rows + rows[:90] + odd_rows)  # repeated rows tie with each other
    items = spark.createDataFrame(
        [(i, " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(30)]
        + [(40, None), (41, ""), (42, "-- !"), (43, "nowhere"), (None, "w1"), (44, "again x"), (44, "AND"), (45, "漢字 É")],
        "item_id long, text string")
    found = sorted(map(tuple, ranked_documents(documents.distinct(), items).collect()))
    assert found == by_sql(documents=documents.distinct().toArrow(), benchmark=items.toArrow())
    assert {r[0] for r in found} >= {*range(30), 44, 45} and not {r[0] for r in found} & {40, 41, 42, 43}


def test_equals_sql_on_the_tables(spark, sf0001):
    tables = {n: duckdb.sql(f"SELECT * FROM '{sf0001}/{n}.parquet'").to_arrow_table() for n in ("documents", "benchmark")}
    assert sorted(map(tuple, ranked_benchmark_documents(spark, sf0001).collect())) == by_sql(**tables)


def test_empty_tables(spark, make_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert ranked_documents(make_documents([(1, "a b")]), none).count() == 0
    assert ranked_documents(make_documents([]), spark.createDataFrame([(1, "a")], none.schema)).count() == 0


def test_tree_prunes_and_keeps_the_best():
    rng = np.random.default_rng(6)
    topics = [rng.choice(600, 25, replace=False) for _ in range(24)]
    terms = [np.sort(rng.choice(topics[i % 24], 12, replace=False)) for i in range(3000)]
    first = np.arange(3001) * 12
    rows = Sparse(np.concatenate(terms), rng.integers(1, 10 ** 6, 36000), first)
    weight = rng.integers(0, 11000, 600)
    queries = Sparse(np.concatenate([np.sort(t) for t in topics]), first[:0], np.arange(25) * 25)
    best = [Best(20) for _ in topics]
    scored = BallTree(rows, np.arange(3000), weight, queries).search(best)
    assert scored < 0.5 * 3000 * 24
    for q, kept in enumerate(best):
        asked = np.zeros(600, np.int64)
        asked[topics[q]] = weight[topics[q]]
        exact = rows.sums(asked[rows.term] * rows.value)
        order = np.lexsort((np.arange(3000), -exact))[:20]
        assert kept.names.tolist() == order.tolist() and kept.scores.tolist() == exact[order].tolist()
