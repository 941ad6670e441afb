"""The report jobs: what they write, what reruns replace, and what they count."""

import dataclasses
import datetime as dt
import glob
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import demand_model, forecast, lines
from shelfspark.plans import jobs
from shelfspark.sources.store import load_store
from tests.builders import daily_series, feed_from_bodies, store_from_lines

AS_OF = dt.datetime(2024, 2, 10)


def _without_lines(store):
    return dataclasses.replace(store, items=store.items.limit(0))


def _files(folder):
    return sorted(glob.glob(f"{folder}/**/*.parquet", recursive=True) + glob.glob(f"{folder}/**/*.csv", recursive=True))


def test_forecast_of_an_emptied_history_leaves_nothing(spark):
    store, out = store_from_lines(spark, daily_series(4, [3, 1, 2])), tempfile.mkdtemp(prefix="forecast-", dir="/tmp")
    full = jobs.demand_forecast_report(store, out, AS_OF)
    assert full.tables["counts"].collect() == [(1,)] and full.tables["forecast"].count() == 7 and _files(out)
    empty = jobs.demand_forecast_report(_without_lines(store), out, AS_OF)
    assert empty.tables["counts"].collect() == [(0,)] and empty.folder is None and not _files(out)


def test_anomaly_csv_of_a_clean_rerun_is_gone(spark):
    out = tempfile.mkdtemp(prefix="anomalies-", dir="/tmp")
    first = jobs.anomaly_report(store_from_lines(spark, daily_series(4, [2] * 25 + [90])), out, AS_OF)
    assert first.tables["csv"].count() == 2 and glob.glob(f"{out}/anomaly_csv_20240210/anomaly_report_20240210.csv")
    clean = jobs.anomaly_report(store_from_lines(spark, daily_series(4, [2] * 25)), out, AS_OF)
    assert "csv" not in clean.tables and not glob.glob(f"{out}/**/*.csv", recursive=True)
    assert clean.tables["anomalies"].count() == 0


def test_backfill_replaces_every_day_of_its_range(spark):
    start, out = dt.date(2024, 1, 1), tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    store = store_from_lines(spark, daily_series(4, [3, 1, 2, 5], price=2.0))
    jobs.sales_report_backfill(store, out, start, start + dt.timedelta(days=3), AS_OF)
    # The second day has lost its lines, and the last one is outside the range that is run again.
    fewer = dataclasses.replace(store, items=store.items.where("quantity not in (1, 5)"))
    again = jobs.sales_report_backfill(fewer, out, start, start + dt.timedelta(days=2), AS_OF)
    assert [(r.report_date.day, r.total_revenue, r.total_orders) for r in again.orderBy("report_date").collect()] == [
        (1, 6.0, 1), (2, 0.0, 0), (3, 4.0, 1)]
    for day, tables in ((1, 3), (2, 1), (3, 3), (4, 3)):
        folder = f"{out}/sales_report_daily/report_date=2024-01-0{day}"
        assert len({path.split("/")[-2] for path in _files(folder)}) == tables, day


def test_low_stock_job_counts_and_quarantines(spark):
    made_up = ['[{"id": 1, "stockQuantity": 2}, {"id": 2, "stockQuantity": 50}, {"id": 3}]', "<html>busy</html>", '{"data": 3}']
    out = tempfile.mkdtemp(prefix="low-", dir="/tmp")
    feed = feed_from_bodies(spark, made_up)
    tables = jobs.low_stock_job(feed, out, AS_OF, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)).tables
    assert tables["counts"].collect() == [(3, 1)]
    stored = spark.read.parquet(f"{out}/low_stock_000000_20250101/quarantine").orderBy("response_id").collect()
    assert [(r.outcome, r.body) for r in stored] == [("invalid_json", made_up[1]), ("unexpected_shape", made_up[2])]
    checked = jobs.feed_validation(feed, out, AS_OF).tables
    assert checked["quarantine"].count() == 2 and checked["status"].count() == 3
    counts = jobs.run_counts(spark.createDataFrame([(5,), (5,), (9,)], "product_id long"), tables["records_fetched"], tables["alerts"])
    assert counts.collect() == [(2, 3, 1)]


def test_report_tables_list_what_is_written(spark):
    out = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    store = store_from_lines(spark, daily_series(4, [3, 1, 2], start=dt.date(2024, 2, 7), price=2.0))
    listed = {(r.report, r.table_name): r.row_count for r in jobs.report_tables(store, out, AS_OF).collect()}
    assert listed == {("sales_report", "summary"): 1, ("sales_report", "top_products"): 1, ("sales_report", "order_lines"): 1,
                      ("forecast", "forecast"): 7, ("forecast", "forecast_pivot"): 1, ("anomaly_report", "high_quantity_orders"): 0,
                      ("anomaly_report", "negative_stock"): 0, ("anomaly_report", "sales_spikes"): 0}


def test_digest_names_the_day_and_its_figures(spark):
    store = store_from_lines(spark, [(1, dt.datetime(2024, 2, 9, 8), 4, 3, 411.5), (2, dt.datetime(2024, 2, 9, 9), 4, 1, 100.0)])
    report = jobs.daily_sales_report(store, tempfile.mkdtemp(prefix="digest-", dir="/tmp"), AS_OF)
    digest = report.tables["digest"].first().asDict()
    assert "February 09, 2024" in digest["body"] + digest["subject"] or "2024-02-09" in digest["subject"]
    assert "1,334.50" in digest["body"] and "2" in digest["body"]


@pytest.mark.parametrize("as_of", ["2025-04-01", "2025-10-07", "2026-05-20", "2026-12-23"])
def test_trained_model_beats_the_moving_average(spark, sf001, as_of):
    store, moment = load_store(spark, sf001), dt.datetime.fromisoformat(as_of)
    known = dataclasses.replace(store, orders=store.orders.where(F.col("order_date") < F.lit(moment).cast("timestamp_ntz")))
    model = demand_model.demand_model(store, as_of)
    units = {r[:2]: r.forecast_units for r in model.collect()}
    assert units == pytest.approx({r[:2]: r.forecast_units for r in demand_model.demand_model(known, as_of).collect()})
    average = forecast.demand_forecast(known, as_of).select("product_id", "forecast_date", "sma_forecast_units")
    actual = forecast.daily_units_by_id(store, moment, 0).withColumnRenamed("sale_date", "forecast_date")
    rows = model.join(average, ["product_id", "forecast_date"], "left").join(actual, ["product_id", "forecast_date"], "left").collect()
    assert len(rows) == 7 * lines.order_lines(known, lines.lookback_filter(known.orders, as_of, 90)).select("product_id").distinct().count()

    def error(forecast_of):
        return math.sqrt(sum((math.log1p(max(forecast_of(r), 0)) - math.log1p(max(r.units_sold or 0, 0))) ** 2 for r in rows) / len(rows))

    assert error(lambda r: r.forecast_units) < min(error(lambda r: r.sma_forecast_units), error(lambda r: 0))


def test_trained_model_without_history(spark):
    store = store_from_lines(spark, daily_series(4, [3, 1, 2]))
    assert demand_model.demand_model(_without_lines(store), AS_OF).count() == 0
    few = demand_model.demand_model(store, dt.datetime(2024, 1, 4)).collect()
    assert len(few) == 7 and all(r.forecast_units >= 0 for r in few)
