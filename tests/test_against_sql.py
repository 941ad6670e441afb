"""Every named run equals its DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from shelfspark import oracle
from shelfspark.plans import runs
from tests.conftest import assert_rows_equal

TABLES = ("products", "shop_orders", "order_items", "feed_responses")


def _duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _py(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", oracle.names())
def test_run_matches_sql(spark, sf001, name):
    run = getattr(runs, f"run_{name}")
    df = run(spark, sf001)
    actual = [tuple(r) for r in df.collect()]
    con = _duck(sf001)
    res = con.execute(oracle.sql(name))
    cols = [d[0] for d in res.description]
    expected = [tuple(_py(v) for v in r) for r in res.fetchall()]
    assert cols == df.columns
    assert len(actual) > 0 or name in {"day_filter"}
    assert_rows_equal(actual, expected)
