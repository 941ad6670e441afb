import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfspark.functions.numeric import round_half_even, round_scaled_even
from shelfspark.operators import lines, sales
from tests.builders import store_from_lines

DAY = dt.date(2024, 3, 5)
NOON = dt.datetime(2024, 3, 5, 12)


def test_revenue_and_distinct_orders(spark):
    store = store_from_lines(spark, [(1, NOON, 10, 2, 10.0), (1, NOON, 20, 1, 20.0), (2, NOON, 10, 5, 10.0)])
    row = sales.sales_summary(store, DAY, dt.datetime(2024, 3, 6)).first()
    assert (row.total_revenue, row.total_orders, row.avg_order_value) == (90.0, 2, 45.0)


def test_empty_day_still_gives_a_row(spark):
    store = store_from_lines(spark, [(1, NOON, 10, 2, 10.0)])
    row = sales.sales_summary(store, dt.date(2024, 3, 9), dt.datetime(2024, 3, 10)).first()
    assert (row.total_revenue, row.total_orders, row.avg_order_value) == (0.0, 0, 0.0)
    assert sales.top_products(store, dt.date(2024, 3, 9)).count() == 0


def test_sub_cent_revenue_rounds_to_zero(spark):
    store = store_from_lines(spark, [(1, NOON, 1, 1, 0.001)])
    assert sales.sales_kpis(store, DAY).first().total_revenue == 0.0


def test_top_products_limit_and_ties(spark):
    rows = [(i, NOON, i, 1, float(i)) for i in range(1, 20)]
    store = store_from_lines(spark, rows)
    assert [r.product_id for r in sales.top_products(store, DAY).collect()] == list(range(19, 9, -1))
    tied = store_from_lines(spark, [(i, NOON, i, 1, 5.0) for i in range(1, 12)])
    assert sorted(r.product_id for r in sales.top_products(tied, DAY).collect()) == list(range(1, 11))


def test_day_boundaries_and_lookback(spark):
    rows = [(1, dt.datetime(2024, 3, 5), 1, 1, 1.0), (2, dt.datetime(2024, 3, 5, 23, 59, 59, 999999), 1, 1, 1.0),
            (3, dt.datetime(2024, 3, 6), 1, 1, 1.0)]
    store = store_from_lines(spark, rows)
    assert sorted(r.id for r in lines.day_filter(store.orders, DAY).collect()) == [1, 2]
    as_of = dt.datetime(2024, 3, 10, 15, 30)
    rows = [(1, as_of - dt.timedelta(days=90), 1, 1, 1.0), (2, as_of - dt.timedelta(days=90, seconds=1), 1, 1, 1.0),
            (3, as_of + dt.timedelta(days=3), 1, 1, 1.0)]
    store = store_from_lines(spark, rows)
    assert sorted(r.id for r in lines.lookback_filter(store.orders, as_of, 90).collect()) == [1, 3]


def test_status_ignored_and_orders_without_lines(spark):
    store = store_from_lines(spark, [(1, NOON, 10, 1, 3.0)])
    extra = spark.createDataFrame([(2, NOON, 9.0, "Cancelled", None)], store.orders.schema)
    store = type(store)(store.products, store.orders.unionByName(extra), store.items)
    assert sales.sales_kpis(store, DAY).first().total_orders == 1
    assert [r.id for r in lines.orders_without_lines(store).collect()] == [2]


def test_rounding_matches_exact_binary_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.665,), (2.675,), (-2.675,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 1.0, 2.67, 2.67, -2.67, None]
    got = [r.r for r in df.select(round_scaled_even("x", 2).alias("r")).collect()]
    assert got[:4] == [round(v * 100) / 100 for v in (0.125, 1.005, 2.665, 2.675)]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from shelfspark.sources.store import load_store
    store = load_store(spark, sf0001)
    a = sorted(map(tuple, sales.product_sales(store, dt.date(2026, 6, 1)).collect()))
    shuffled = type(store)(store.products.repartition(7), store.orders.repartition(3), store.items.repartition(11))
    b = sorted(map(tuple, sales.product_sales(shuffled, dt.date(2026, 6, 1)).collect()))
    assert a == b


def test_very_small_prices_count(spark):
    store = store_from_lines(spark, [(1, NOON, 1, 1_000_000, 0.0000004), (2, NOON, 2, 3, 0.1)])
    assert {r.product_id: r.revenue for r in sales.product_sales(store, DAY).collect()} == pytest.approx({1: 0.4, 2: 0.3}, rel=1e-14)
    assert sales.sales_kpis(store, DAY).first().total_revenue == 0.7
