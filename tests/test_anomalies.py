import datetime as dt

import pytest

from shelfspark.operators import anomalies
from shelfspark.schemas import PRODUCTS
from shelfspark.sources.store import Store
from tests.builders import daily_series, store_from_lines

AS_OF = dt.datetime(2024, 3, 2)


def test_high_quantity_line(spark):
    # 24 lines of 1 to 4 units and one of 61: mean 4.84, sum of squared differences 3315.36.
    store = store_from_lines(spark, daily_series(6, [1, 2, 3, 4] * 6 + [61]))
    rows = anomalies.high_quantity_orders(store, AS_OF, None, 4.0).collect()
    assert [r.order_id for r in rows] == [25]
    z = anomalies.group_zscore(store, AS_OF, None).where("quantity = 61").first()
    assert z.mean_quantity == pytest.approx(4.84)
    assert z.std_quantity == pytest.approx((3315.36 / 24) ** 0.5)
    assert z.z_score == pytest.approx(56.16 / (3315.36 / 24) ** 0.5)
    flat = store_from_lines(spark, daily_series(6, [8] * 17))
    assert anomalies.high_quantity_orders(flat, AS_OF, None, 1.0).count() == 0
    assert anomalies.sales_spikes(flat, AS_OF, None, 1.0).count() == 0


@pytest.mark.parametrize("price", [0.4, 0.0000004, 0.00000000031])
def test_spikes_are_found_at_any_price(spark, price):
    store = store_from_lines(spark, daily_series(6, [20] * 12 + [100] + [20] * 9, price=price))
    [spike] = anomalies.sales_spikes(store, AS_OF, None, 3.0).collect()
    assert spike.sale_date == dt.date(2024, 1, 13) and spike.z_score == pytest.approx(21 / 22 ** 0.5)
    flat = store_from_lines(spark, daily_series(6, [20] * 22, price=price))
    assert anomalies.sales_spikes(flat, AS_OF, None, 0.5).count() == 0


@pytest.mark.parametrize("n,flagged", [(10, 0), (11, 1)])
def test_needs_enough_rows_to_pass_three(spark, n, flagged):
    store = store_from_lines(spark, daily_series(1, [1] * (n - 1) + [100]))
    assert anomalies.high_quantity_orders(store, AS_OF, None, 3.0).count() == flagged


def test_low_values_never_flag(spark):
    store = store_from_lines(spark, daily_series(1, [500] * 29 + [5]))
    assert anomalies.high_quantity_orders(store, AS_OF, None, 2.0).count() == 0


def test_price_spike_without_quantity_anomaly(spark):
    rows = daily_series(1, [3] * 30)
    rows[12] = (rows[12][0], rows[12][1], 1, 3, 100.0)
    store = store_from_lines(spark, rows)
    assert anomalies.high_quantity_orders(store, AS_OF, None, 3.0).count() == 0
    spikes = anomalies.sales_spikes(store, AS_OF, None, 3.0).collect()
    assert [r.sale_date for r in spikes] == [dt.date(2024, 1, 13)]


def test_negative_stock(spark):
    products = spark.createDataFrame([(i, f"P{i}", f"S{i}", s, 1.0, None) for i, s in
                                      [(31, None), (32, -48), (33, 206), (36, -3), (38, 0), (41, 9)]], PRODUCTS)
    store = Store(products, products.limit(0), products.limit(0))
    rows = anomalies.negative_stock(store, AS_OF).collect()
    assert sorted(r.product_id for r in rows) == [32, 36]
    assert {r.detail for r in rows} == {"stock=-48 (must be ≥ 0)", "stock=-3 (must be ≥ 0)"}
    assert rows[0].detected_at == "2024-03-02T00:00:00.000000"


def test_combined_report_texts(spark):
    start = dt.date(2024, 1, 31)
    lines = daily_series(1, [4] * 29 + [500], start=start, price=89.99)
    lines[-1] = (999, lines[-1][1], 1, 500, 89.99)
    products = [(1, "Widget", "W-1", 5, 89.99, None), (7, "Gadget 😀", "G-7", -3, 1.0, None)]
    store = store_from_lines(spark, lines, products)
    union = anomalies.detect_anomalies(store, dt.datetime(2024, 3, 2), None, 3.0, 3.0)
    by_cat = {r.anomaly_category: r for r in union.collect()}
    assert by_cat["High Quantity Orders"].detail == "qty=500 (μ=20.5, σ=90.6, z=5.29)"
    assert by_cat["High Quantity Orders"].z_score == pytest.approx(5.2946513892166065, rel=1e-12)
    assert by_cat["Sales Spikes"].detail == "revenue=$44995.00 (μ=$1847.79, σ=$8149.21, z=5.29)"
    assert by_cat["Negative Stock"].detail == "stock=-3 (must be ≥ 0)" and by_cat["Negative Stock"].z_score is None
    assert union.columns[9] == "anomaly_category" and len(union.columns) == 14
    summary = {r.anomaly_category: r.anomaly_count for r in anomalies.anomaly_summary(union).collect()}
    assert summary == {"High Quantity Orders": 1, "Negative Stock": 1, "Sales Spikes": 1, "TOTAL": 3}
    msg = {r.product_id: r.message for r in anomalies.anomaly_messages(union).collect() if r.product_id == 7}
    assert msg[7] == "↳ Gadget 😀" + " " * 12 + "  stock=-3 (must be ≥ 0)"


def test_empty_categories_keep_columns(spark):
    store = store_from_lines(spark, daily_series(1, [5] * 5))
    union = anomalies.detect_anomalies(store, AS_OF, None)
    assert union.count() == 0 and len(union.schema.fields) == 14
    summary = {r.anomaly_category: r.anomaly_count for r in anomalies.anomaly_summary(union).collect()}
    assert summary["TOTAL"] == 0 and summary["Sales Spikes"] == 0


def test_higher_threshold_flags_a_subset(spark, sf001):
    from shelfspark.sources.store import load_store
    store = load_store(spark, sf001)
    as_of = dt.datetime(2027, 1, 1)
    low = {tuple(r) for r in anomalies.high_quantity_orders(store, as_of, 90, 2.0).select("order_id", "product_id").collect()}
    high = {tuple(r) for r in anomalies.high_quantity_orders(store, as_of, 90, 3.0).select("order_id", "product_id").collect()}
    assert high <= low and len(high) < len(low)
    sweep = anomalies.anomaly_threshold_sweep(store, as_of, 90).collect()
    for cat in ("High Quantity Orders", "Sales Spikes"):
        counts = [r.anomaly_count for r in sorted(sweep, key=lambda r: r.threshold) if r.anomaly_category == cat]
        assert counts == sorted(counts, reverse=True)
