import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfspark.operators import anomalies
from shelfspark.schemas import ORDER_ITEMS, PRODUCTS, SHOP_ORDERS
from shelfspark.sources.store import load_store
from shelfspark.streaming import anomaly_alerts, daily_revenue
from shelfspark.streaming.keyed_sums import KeyedSums
from shelfspark.streaming.low_stock import read_stream


def _copy_items(spark, data_dir, parts):
    """Split the whole order-line table into ``parts`` files; every part is written, one after another."""
    src = tempfile.mkdtemp(prefix="items-src-", dir="/tmp")
    items = spark.read.schema(ORDER_ITEMS).parquet(os.path.join(data_dir, "order_items.parquet"))
    return src, [items.where(F.pmod(F.col("id"), F.lit(parts)) == i) for i in range(parts)]


def test_alert_stream_in_one_batch_equals_full_history_detectors(spark, sf0001):
    store = load_store(spark, sf0001)
    src, chunks = _copy_items(spark, sf0001, 1)
    chunks[0].coalesce(1).write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="alerts-out-", dir="/tmp")

    def run():
        orders = read_stream(spark, os.path.join(sf0001, "shop_orders.parquet"), SHOP_ORDERS)
        q = anomaly_alerts.start_anomaly_alert_stream(read_stream(spark, src, ORDER_ITEMS), orders, out,
                                                      f"{out}/_checkpoint", 3.0, {"availableNow": True})
        q.awaitTermination()

    run()
    got = anomaly_alerts.read_alerts(spark, out, store.products)
    as_of = dt.datetime(2027, 1, 1)
    hq = {(r.order_id, r.product_id, r.quantity) for r in anomalies.high_quantity_orders(store, as_of, None).collect()}
    sp = {(r.product_id, r.sale_date) for r in anomalies.sales_spikes(store, as_of, None).collect()}
    rows = got.collect()
    assert {(r.order_id, r.product_id, r.quantity) for r in rows if r.anomaly_type == "High Quantity Order"} == hq
    assert {(r.product_id, r.sale_date) for r in rows if r.anomaly_type == "Sales Spike"} == sp
    run()
    assert got.count() == len(rows)


def test_daily_revenue_stream_over_two_arrivals_and_a_restart(spark, sf0001):
    store = load_store(spark, sf0001)
    src, chunks = _copy_items(spark, sf0001, 2)
    out = tempfile.mkdtemp(prefix="rev-out-", dir="/tmp")

    def run():
        orders = read_stream(spark, os.path.join(sf0001, "shop_orders.parquet"), SHOP_ORDERS)
        q = daily_revenue.start_daily_revenue_stream(read_stream(spark, src, ORDER_ITEMS, max_files_per_trigger=1), orders,
                                                     out, f"{out}/_checkpoint", {"availableNow": True})
        q.awaitTermination()

    chunks[0].coalesce(1).write.mode("append").parquet(src)
    run()
    chunks[1].coalesce(1).write.mode("append").parquet(src)
    run()
    got = sorted(map(tuple, daily_revenue.read_daily_revenue(spark, out, store.products).collect()))
    o = store.orders.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("sale_date"))
    p = store.products.select(F.col("id").alias("product_id"))
    lines = store.items.join(o, "order_id").join(p, "product_id")
    want = lines.groupBy("sale_date", "product_id").agg(
        F.sum("quantity").cast("long").alias("u"),
        (F.sum(F.round(F.col("unit_price") * 1e6).cast("long") * F.col("quantity")) / 1e6).alias("r"))
    want = sorted(map(tuple, want.collect()))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-6


def test_lines_and_orders_that_arrive_while_the_stream_runs(spark):
    """A line before its order, and an order placed after the stream began, count exactly once."""
    src, orders, out = (tempfile.mkdtemp(prefix=f"late-{n}-", dir="/tmp") for n in ("items", "orders", "out"))
    products = spark.createDataFrame([(1, "Lamp", "L-1", 5, 2.0, None)], PRODUCTS)
    noon = dt.datetime(2026, 5, 1, 12)

    def add(path, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    add(orders, [(1, noon, 2.0, "paid", None)], SHOP_ORDERS)
    add(src, [(1, 1, 1, 1, 2.0), (2, 2, 1, 10, 2.0)], ORDER_ITEMS)
    query = daily_revenue.start_daily_revenue_stream(
        read_stream(spark, src, ORDER_ITEMS), read_stream(spark, orders, SHOP_ORDERS), out, f"{out}/_checkpoint",
        {"processingTime": "0 seconds"})

    def current():
        query.processAllAvailable()
        return [(r.units_sold, r.revenue) for r in daily_revenue.read_daily_revenue(spark, out, products).collect()]

    try:
        assert current() == [(1, 2.0)]
        add(orders, [(2, noon, 20.0, "paid", None), (3, noon, 200.0, "paid", None)], SHOP_ORDERS)
        assert current() == [(11, 22.0)]  # the order has released its line
        add(src, [(3, 3, 1, 100, 2.0)], ORDER_ITEMS)
        assert current() == [(111, 222.0)]
        add(src, [(4, 3, 1, 1000, 2.0), (5, 3, 7, 5, 1.0)], ORDER_ITEMS)  # product 7 is not in the catalog
        assert current() == [(1111, 2222.0)]
    finally:
        query.stop()


def test_streams_read_what_arrives_once_and_hold_no_rows_in_memory(spark):
    src, orders, out = (tempfile.mkdtemp(prefix=f"once-{n}-", dir="/tmp") for n in ("items", "orders", "out"))
    noon = dt.datetime(2026, 5, 1, 12)
    spark.createDataFrame([(i, noon, 2.0, "paid", None) for i in range(100)], SHOP_ORDERS).write.mode("append").parquet(orders)
    spark.createDataFrame([(i, i // 2, i % 5, 1, 2.0) for i in range(200)], ORDER_ITEMS).write.mode("append").parquet(src)
    for name, start in (("days", daily_revenue.start_daily_revenue_stream), ("alerts", anomaly_alerts.start_anomaly_alert_stream)):
        query = start(read_stream(spark, src, ORDER_ITEMS), read_stream(spark, orders, SHOP_ORDERS), f"{out}/{name}",
                      f"{out}/{name}/_checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 300
        assert not any(p["stateOperators"] for p in query.recentProgress)


def test_keyed_sums_keep_one_row_per_key_and_survive_a_replay(spark):
    table = KeyedSums(tempfile.mkdtemp(prefix="sums-", dir="/tmp") + "/t", {"k": "long", "d": "long"}, {"n": "long"}, 4)

    def add(batch_id, *rows):
        return sorted(map(tuple, table.add(spark.createDataFrame(rows, "k long, d long, n long"), batch_id).collect()))

    add(0, *((k, d, 1) for k in range(20) for d in range(3)))
    for batch_id in range(1, 6):
        add(batch_id, (3, 0, 10), (4, 9, 1))
        replayed = add(batch_id, (3, 0, 10), (4, 9, 1))
    assert (3, 0, 51) in replayed and (4, 9, 5) in replayed
    rows = table.read(spark).collect()
    assert len(rows) == len({r[:2] for r in rows}) == 61 and sum(r.n for r in rows) == 60 + 55
    stored = spark.read.parquet(table.path)
    assert stored.count() < 2 * len(rows) and stored.select("version").distinct().count() <= 3


def test_a_first_batch_is_written_without_being_kept_aside(spark, monkeypatch):
    table = KeyedSums(tempfile.mkdtemp(prefix="first-", dir="/tmp") + "/t", {"k": "long"}, {"n": "long"}, 4)
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(1) or persist(self, *level))
    rows = spark.createDataFrame([(1, 2), (1, 3), (None, 4)], "k long, n long")
    for _ in range(2):  # a replay gives the same
        assert {tuple(r) for r in table.add(rows, 0).collect()} == {(1, 5), (None, 4)}
        assert {tuple(r) for r in table.read(spark).collect()} == {(1, 5), (None, 4)}
        kept.append(0)
    assert kept == [0, 1, 0]


def test_days_of_a_best_seller_are_summed_in_several_buckets(spark):
    src, orders, out = (tempfile.mkdtemp(prefix=f"seller-{n}-", dir="/tmp") for n in ("items", "orders", "out"))
    day = dt.datetime(2026, 5, 1, 12)
    spark.createDataFrame([(i, day + dt.timedelta(days=i % 40), 2.0, "paid", None) for i in range(80)], SHOP_ORDERS).write.mode("append").parquet(orders)
    spark.createDataFrame([(i, i, 1, 3, 2.0) for i in range(80)], ORDER_ITEMS).write.mode("append").parquet(src)
    daily_revenue.start_daily_revenue_stream(read_stream(spark, src, ORDER_ITEMS), read_stream(spark, orders, SHOP_ORDERS), out,
                                             f"{out}/_checkpoint", {"availableNow": True}).awaitTermination()
    stored = spark.read.parquet(f"{out}/daily_revenue")
    assert {(r.units_sold, r.revenue_micros) for r in stored.collect()} == {(6, 12_000_000)} and stored.count() == 40
    assert stored.select("bucket").distinct().count() > 10
