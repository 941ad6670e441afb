"""The four batch jobs and the run-level reports built from them.

Each job returns its results as DataFrames read back from what it wrote, so the
returned rows are exactly the stored ones and later steps start from the written
tables instead of recomputing the plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.temporal import as_date, as_datetime, date_lit, ntz
from shelfspark.operators import anomalies, demand_model, forecast, lines, messages, sales, stock
from shelfspark.plans import sinks
from shelfspark.sources import feed as feed_source
from shelfspark.sources.store import Store


@dataclass
class JobResult:
    """Named result tables of one job run and the folder they were written to."""

    folder: str | None
    tables: dict[str, DataFrame]


def daily_sales_report(store: Store, out_dir: str, as_of, report_date=None, k: int = 10) -> JobResult:
    """Summary, top products and raw lines of one day, written as that day's report.

    ``report_date`` defaults to the day before ``as_of``.  An empty day still writes
    the summary row (and empty tables with their columns).  The digest is built
    from the written summary.
    """
    day = as_date(report_date) if report_date is not None else as_date(as_datetime(as_of)) - dt.timedelta(days=1)
    day_lines = lines.order_lines_for_date(store, day)
    tables = sinks.write_report(out_dir, "sales_report", day, {
        "summary": sales.sales_summary(store, day, as_of),
        "top_products": sales.top_products(store, day, k),
        "order_lines": day_lines,
    })
    tables["digest"] = messages.sales_digest(tables["summary"])
    return JobResult(sinks.report_folder(out_dir, "sales_report", day), tables)


def demand_forecast_report(store: Store, out_dir: str, as_of, days: int | None = 90, horizon: int = 7,
                           window: int = 7) -> JobResult:
    """Forecast and pivot from the lookback history, and how many products they cover.

    The history's daily units are checkpointed once (to ``spark.checkpoint.dir``), and all tables
    are derived from them.  An empty history writes nothing, and clears what an earlier run for
    the same day has left.
    """
    daily = forecast.daily_units_by_id(store, as_of, days).checkpoint()
    day = as_date(as_datetime(as_of))
    folder = sinks.report_folder(out_dir, "forecast", day)
    if daily.isEmpty():
        for name in ("forecast", "forecast_pivot"):
            sinks.clear_table(daily.sparkSession, f"{folder}/{name}")
        return JobResult(None, {"counts": forecast_counts(daily)})
    lo, hi = forecast.calendar_bounds(daily)
    moments = forecast.series_moments(daily, lo, hi, window)
    pivot = forecast.pivot_from_moments(moments, store, horizon, window)
    tables = sinks.write_report(out_dir, "forecast", day, {
        "forecast": forecast.forecast_from_moments(moments, store, as_of, horizon, window),
        "forecast_pivot": forecast.pivot_with_dates(pivot, as_of, horizon),
    })
    tables["counts"] = forecast_counts(tables["forecast_pivot"])
    return JobResult(folder, tables)


def demand_model_report(store: Store, out_dir: str, as_of, horizon: int = 7) -> JobResult:
    """The trained model's forecast, written as the report of the day of ``as_of``."""
    day = as_date(as_datetime(as_of))
    tables = sinks.write_report(out_dir, "demand_model", day, {"demand_model": demand_model.demand_model(store, as_of, horizon)})
    return JobResult(sinks.report_folder(out_dir, "demand_model", day), tables)


def purchase_plan(store: Store, out_dir: str, as_of, days: int | None = 90, horizon: int = 7) -> JobResult:
    """What to order for the coming ``horizon`` days, written as the plan of the day of ``as_of``."""
    day = as_date(as_datetime(as_of))
    tables = sinks.write_report(out_dir, "purchase_plan", day, {
        "purchase_plan": forecast.purchase_plan(store, as_of, days, horizon)})
    return JobResult(sinks.report_folder(out_dir, "purchase_plan", day), tables)


def anomaly_report(store: Store, out_dir: str, as_of, days: int | None = 90, quantity_threshold: float = 3.0,
                   revenue_threshold: float = 3.0) -> JobResult:
    """All three detectors, one table per category, the combined CSV, the summary and messages."""
    day = as_date(as_datetime(as_of))
    written = sinks.write_report(out_dir, "anomaly_report", day, {
        "high_quantity_orders": anomalies.high_quantity_orders(store, as_of, days, quantity_threshold),
        "negative_stock": anomalies.negative_stock(store, as_of),
        "sales_spikes": anomalies.sales_spikes(store, as_of, days, revenue_threshold),
    })
    combined = anomalies.anomaly_union(written["high_quantity_orders"], written["negative_stock"],
                                       written["sales_spikes"])
    tables = dict(written)
    tables["anomalies"] = combined
    tables["summary"] = anomalies.anomaly_summary(combined)
    tables["messages"] = anomalies.anomaly_messages(combined)
    stamp = day.strftime("%Y%m%d")
    csv_folder = f"{out_dir.rstrip('/')}/anomaly_csv_{stamp}"
    if combined.isEmpty():
        sinks.clear_table(store.orders.sparkSession, csv_folder)
    else:
        path = sinks.write_single_csv(combined, csv_folder, f"anomaly_report_{stamp}.csv")
        tables["csv"] = sinks.read_anomaly_csv(store.orders.sparkSession, path)
    return JobResult(sinks.report_folder(out_dir, "anomaly_report", day), tables)


def low_stock_job(feed: DataFrame, out_dir: str, as_of, poll_from, poll_to, threshold: int = 10) -> JobResult:
    """Alerts, rejects, warning lines and chat payloads of the responses fetched in [poll_from, poll_to).

    Bodies are parsed once, into the table ``responses``.  Alerts, rejected records and the
    responses that could not be read are split from it, and ``counts`` says how many records
    were fetched and alerts raised.  Every poll has a folder of its own, named for its start,
    which a rerun replaces.
    """
    start = as_datetime(poll_from)
    report, day = f"low_stock_{start.strftime('%H%M%S')}", as_date(start)
    read = sinks.write_report(out_dir, report, day, {
        "responses": feed_source.read_responses(stock.in_range(feed, poll_from, poll_to))})["responses"]
    written = sinks.write_report(out_dir, report, day, {
        "alerts_with_position": stock.flag_low(read, threshold, as_of).select(*stock.ALERT_COLUMNS, "position"),
        "rejects": read.where(F.col("stock_issue").isNotNull()).select(
            "response_id", "fetched_at", "position", "id", "name", "sku", F.col("stock_issue").alias("reason")),
        "quarantine": feed_source.quarantined(read),
    })
    alerts = written["alerts_with_position"]
    records = read.where(F.col("position").isNotNull())
    tables = {
        "alerts": alerts.select(*stock.ALERT_COLUMNS),
        "rejects": written["rejects"],
        "quarantine": written["quarantine"],
        "messages": messages.low_stock_messages(alerts),
        "payload": messages.low_stock_payload(alerts, as_of),
        "records_fetched": records,
        "counts": low_stock_counts(records, alerts),
    }
    return JobResult(sinks.report_folder(out_dir, report, day), tables)


def feed_validation(feed: DataFrame, out_dir: str, as_of) -> JobResult:
    """Outcome of every stored response; those that could not be read are kept, with their body, in ``quarantine``."""
    day = as_date(as_datetime(as_of))
    status = sinks.write_report(out_dir, "feed_validation", day, {"status": feed_source.feed_response_status(feed, with_body=True)})["status"]
    tables = sinks.write_report(out_dir, "feed_validation", day, {"quarantine": feed_source.quarantined(status)})
    tables["status"] = status.drop("body")
    return JobResult(sinks.report_folder(out_dir, "feed_validation", day), tables)


def forecast_counts(forecast_rows: DataFrame) -> DataFrame:
    """One row: how many products a forecast covers."""
    return forecast_rows.agg(F.count_distinct("product_id").alias("products_forecast"))


def low_stock_counts(records_fetched: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: feed records fetched and low-stock alerts raised."""
    return records_fetched.agg(F.count("*").alias("records_fetched")).withColumn(
        "alerts_raised", alerts.select(F.count("*")).scalar())


def run_counts(forecast_rows: DataFrame, records_fetched: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: products forecast, feed records fetched and low-stock alerts raised."""
    return forecast_counts(forecast_rows).crossJoin(low_stock_counts(records_fetched, alerts))


def report_tables(store: Store, out_dir: str, as_of, report_date=None) -> DataFrame:
    """Run the three batch reports and list every written table with its row count."""
    day = as_date(report_date) if report_date is not None else as_date(as_datetime(as_of)) - dt.timedelta(days=1)
    run_day = as_date(as_datetime(as_of))
    runs = [("sales_report", day, daily_sales_report(store, out_dir, as_of, day), ["summary", "top_products",
                                                                                   "order_lines"]),
            ("forecast", run_day, demand_forecast_report(store, out_dir, as_of), ["forecast", "forecast_pivot"]),
            ("anomaly_report", run_day, anomaly_report(store, out_dir, as_of),
             ["high_quantity_orders", "negative_stock", "sales_spikes"])]
    counts = [result.tables[name].agg(F.count("*").alias("row_count")).select(
        F.lit(report).alias("report"), date_lit(d).alias("report_date"), F.lit(name).alias("table_name"),
        F.col("row_count").cast("long"))
        for report, d, result, names in runs for name in names if name in result.tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def sales_report_backfill(store: Store, out_dir: str, first, last, as_of, k: int = 10) -> DataFrame:
    """Daily summaries, top products and raw lines for every day of a range, one Spark job per table.

    Every day has a report folder of its own, and rerunning a range replaces the folders of its
    days only, those of days that have no lines any more included.  The range's lines are
    joined and checkpointed once.  Returns the summary rows of the range.
    """
    start, end = as_date(first), as_date(last)
    o = store.orders.where((F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(end + dt.timedelta(days=1))))
    found = lines.order_lines(store, o).checkpoint()
    summary = sales.sales_report_backfill(store, start, end, as_of, found)
    written = sinks.write_days(summary, out_dir, "summary", start, end, ())
    empty = [r.report_date for r in written.where("total_orders = 0").select("report_date").collect()]
    sinks.write_days(sales.top_products_by_day(store, start, end, k, found), out_dir, "top_products", start, end, empty)
    sinks.write_days(found.select(
        "order_id", "order_date", "customer_name", "product_id", "product_name", "sku", "quantity", "unit_price",
        lines.line_total(), F.to_date("order_date").alias("report_date")), out_dir, "order_lines", start, end, empty)
    return written.select("report_date", "total_revenue", "total_orders", "avg_order_value", "generated_at")
