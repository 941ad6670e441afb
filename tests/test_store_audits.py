"""Weekly best sellers, the status audit, baskets, the purchase plan and stock episodes on small tables made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import baskets, forecast, lines, sales
from shelfspark.schemas import PRODUCTS
from tests.builders import daily_series, store_from_lines

NOON = dt.datetime(2024, 3, 5, 12)


def test_a_week_across_new_year_is_one_week(spark):
    store = store_from_lines(spark, [(1, dt.datetime(2024, 12, 30), 1, 1, 2.0), (2, dt.datetime(2025, 1, 5, 23, 59), 1, 1, 2.0),
                                     (3, dt.datetime(2027, 1, 1), 1, 1, 1.0)])
    got = sorted((str(r.week_start), r.iso_week, r.units_sold) for r in sales.top_products_by_week(store).collect())
    assert got == [("2024-12-30", "2025-W01", 2), ("2026-12-28", "2026-W53", 1)]


def test_audit_counts_an_order_once_and_folds_statuses(spark):
    store = store_from_lines(spark, [(1, NOON, 1, 2, 5.0), (1, NOON, 2, 1, 1.0)])
    orders = [(1, NOON, 12.0, " Refunded\t", None), (2, NOON, 3.0, "refunded", None), (3, NOON, 4.0, " ", None), (4, NOON, 1.0, None, None)]
    store = type(store)(store.products, spark.createDataFrame(orders, store.orders.schema), store.items)
    got = {r.status: (r.orders, r.entered_total, r.line_revenue) for r in sales.revenue_audit(store).collect()}
    assert got == {"refunded": (2, 15.0, 11.0), "unknown": (2, 5.0, 0.0)}


def test_lift_of_pairs(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3)]
    store = store_from_lines(spark, [(o, NOON, p, 1, 1.0) for o, p in lines] + [(3, NOON, 1, -1, 1.0)])
    got = {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in baskets.bought_together(store).collect()}
    assert got == {(1, 2): (2, 1.5), (1, 3): (1, 0.75), (2, 3): (1, 0.75)}


@pytest.mark.parametrize("on_hand, order", [(5, 16), (-2, 23), (21, None), (None, "unknown")])
def test_purchase_plan_covers_the_forecast(spark, on_hand, order):
    products = spark.createDataFrame([(1, "Lamp", "L-1", on_hand, 1.0, None)], PRODUCTS)
    store = store_from_lines(spark, daily_series(1, [3] * 7))
    store = type(store)(products, store.orders, store.items)
    rows = forecast.purchase_plan(store, dt.datetime(2024, 1, 8)).collect()
    if order is None:
        assert rows == []
    else:
        assert rows[0].forecast_units == 21.0
        assert rows[0].order_units == (None if order == "unknown" else order)


def test_lines_of_a_best_seller_are_spread_over_tasks(spark):
    sold = [(i, NOON, 1 if i % 2 else 2 + i, 1, 1.0) for i in range(2000)]
    store = store_from_lines(spark, sold)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        got = lines.order_lines(store).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.order_id, r.product_id, r.product_name) for r in got) == [(i, p, f"Product {p}") for i, _, p, *_ in sold]
    assert len({r.task for r in got if r.product_id == 1}) > 2


def test_baskets_get_more_tasks_with_more_lines(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 10)
    store = store_from_lines(spark, [(i // 2, NOON, i % 2, 1, 1.0) for i in range(300)])
    assert baskets.purchases(store).rdd.getNumPartitions() == 31
    assert [tuple(r) for r in baskets.bought_together(store).collect()] == [(0, 1, 150, 150, 150, 1.0)]
