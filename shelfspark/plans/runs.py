"""Named runs: each query over a folder of store tables, with the defaults of
:mod:`shelfspark.plans.params`.  Every function takes ``(spark, data_dir)`` and
returns a DataFrame; jobs that write output put it under the session's checkpoint
root (``spark.checkpoint.dir``), a folder shared by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import anomalies, approx, backtest, baskets, forecast, lines, messages, sales, stock
from shelfspark.plans import jobs
from shelfspark.session import scratch_path
from shelfspark.sources import curate, feed
from shelfspark.schemas import ORDER_ITEMS, SHOP_ORDERS
from shelfspark.streaming import anomaly_alerts as anomaly_alert_stream
from shelfspark.streaming import daily_revenue as daily_revenue_stream
from shelfspark.streaming import low_stock as low_stock_stream
from shelfspark.streaming import stock_table
from shelfspark.plans import params as P
from shelfspark.sources.store import load_store, read_table, table_path


# --- order lines and their filters -------------------------------------------------------

def run_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.order_lines(load_store(spark, data_dir))


def run_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.day_filter(read_table(spark, data_dir, "shop_orders"), P.REPORT_DATE).select("id", "order_date")


def run_lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    return lines.lookback_filter(orders, P.AS_OF, P.LOOKBACK_DAYS).select("id", "order_date")


def run_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "order_items")
    return items.select("id", "order_id", "product_id", "quantity", "unit_price", lines.line_total())


def run_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders").select("id", "order_date", lines.sale_date())


def run_order_lines_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.order_lines_for_date(load_store(spark, data_dir), P.REPORT_DATE)


def run_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.sales_history(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_recent_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.recent_order_lines(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.orphan_order_lines(load_store(spark, data_dir))


def run_orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.orders_without_lines(load_store(spark, data_dir))


# --- daily sales ----------------------------------------------------------------------------

def run_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis(load_store(spark, data_dir), P.REPORT_DATE)


def run_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_summary(load_store(spark, data_dir), P.REPORT_DATE, P.AS_OF)


def run_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_sales(load_store(spark, data_dir), P.REPORT_DATE)


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(load_store(spark, data_dir), P.REPORT_DATE, P.TOP_K)


def run_top_products_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_range(load_store(spark, data_dir), P.RANGE_FIRST, P.RANGE_LAST, P.TOP_K)


def run_top_products_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_day(load_store(spark, data_dir), P.RANGE_FIRST, P.RANGE_LAST, P.TOP_K)


def run_top_products_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_week(load_store(spark, data_dir), P.TOP_K)


def run_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_audit(load_store(spark, data_dir))


def run_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.bought_together(load_store(spark, data_dir))


# --- demand forecast --------------------------------------------------------------------------

def run_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_units(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sold_products(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sales_calendar(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_product_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_calendar(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_demand(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.ordered_series(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_sma_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sma_forecast(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS, P.WINDOW)


def run_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.trend_forecast(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS, P.HORIZON)


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.demand_forecast(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS, P.HORIZON, P.WINDOW)


def run_forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_pivot(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS, P.HORIZON, P.WINDOW)


# --- anomalies ----------------------------------------------------------------------------------

def run_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.group_zscore(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_high_quantity_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.high_quantity_orders(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS, P.Z_THRESHOLD)


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.daily_revenue(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS)


def run_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.sales_spikes(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS, P.Z_THRESHOLD)


def run_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.product_stock(load_store(spark, data_dir))


def run_negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.negative_stock(load_store(spark, data_dir), P.AS_OF)


def run_anomaly_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.detect_anomalies(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS,
                                      P.Z_THRESHOLD, P.Z_THRESHOLD)


def run_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_summary(run_anomaly_union(spark, data_dir))


def run_anomaly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_messages(run_anomaly_union(spark, data_dir))


def run_anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_threshold_sweep(load_store(spark, data_dir), P.AS_OF, P.LOOKBACK_DAYS,
                                             P.SWEEP_THRESHOLDS)


def run_anomaly_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.detect_anomalies(load_store(spark, data_dir), P.AS_OF, None, P.Z_THRESHOLD, P.Z_THRESHOLD)


# --- stock feed ---------------------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def run_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.product_feed(_feed(spark, data_dir))


def run_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_products(_feed(spark, data_dir))


def run_feed_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every stored response, from a run that also writes the quarantine."""
    return jobs.feed_validation(_feed(spark, data_dir), _out(spark, "feed_validation"), P.AS_OF).tables["status"]


def run_missing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.missing_stock(_feed(spark, data_dir))


def run_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.low_stock(_feed(spark, data_dir), P.LOW_STOCK_THRESHOLD, P.AS_OF)


def run_low_stock_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.low_stock_by_poll(_feed(spark, data_dir), P.LOW_STOCK_THRESHOLD)


def run_feed_stock_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.feed_stock_latest(feed.feed_products(_feed(spark, data_dir)))


def run_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_reconciliation(read_table(spark, data_dir, "products"), feed.feed_products(_feed(spark, data_dir)))


def run_low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.low_stock_episodes(feed.feed_products(_feed(spark, data_dir)), P.LOW_STOCK_THRESHOLD)


def run_low_stock_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = stock.low_stock_alerts(_feed(spark, data_dir), P.LOW_STOCK_THRESHOLD, P.AS_OF, P.POLL_FROM, P.POLL_TO)
    return messages.low_stock_messages(alerts)


def run_low_stock_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    records = feed.feed_products(stock.in_range(_feed(spark, data_dir), P.POLL_FROM, P.POLL_TO))
    return messages.low_stock_payload(stock.flag_low(records, P.LOW_STOCK_THRESHOLD, P.AS_OF), P.AS_OF)


def run_sales_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.sales_digest(run_sales_summary(spark, data_dir))


# --- jobs -------------------------------------------------------------------------------------------

def _out(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, job)


def run_daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    result = jobs.daily_sales_report(load_store(spark, data_dir), _out(spark, "sales_report"), P.AS_OF, P.REPORT_DATE)
    return result.tables["summary"]


def run_demand_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = load_store(spark, data_dir)
    result = jobs.demand_forecast_report(store, _out(spark, "forecast"), P.AS_OF, P.LOOKBACK_DAYS, P.HORIZON,
                                         P.WINDOW)
    if "forecast" in result.tables:
        return result.tables["forecast"]
    return forecast.demand_forecast(store, P.AS_OF, P.LOOKBACK_DAYS, P.HORIZON, P.WINDOW)


def run_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    result = jobs.demand_model_report(load_store(spark, data_dir), _out(spark, "demand_model"), P.AS_OF, P.HORIZON)
    return result.tables["demand_model"]


def run_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    result = jobs.purchase_plan(load_store(spark, data_dir), _out(spark, "purchase_plan"), P.AS_OF, P.LOOKBACK_DAYS,
                                P.HORIZON)
    return result.tables["purchase_plan"]


def _anomaly_job(spark: SparkSession, data_dir: str):
    return jobs.anomaly_report(load_store(spark, data_dir), _out(spark, "anomaly_report"), P.AS_OF,
                               P.LOOKBACK_DAYS, P.Z_THRESHOLD, P.Z_THRESHOLD)


def run_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomaly_job(spark, data_dir).tables["anomalies"]


def run_anomaly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _anomaly_job(spark, data_dir).tables
    return tables.get("csv", tables["anomalies"].limit(0))


def _low_stock_job(spark: SparkSession, data_dir: str):
    return jobs.low_stock_job(_feed(spark, data_dir), _out(spark, "low_stock"), P.AS_OF, P.POLL_FROM, P.POLL_TO,
                              P.LOW_STOCK_THRESHOLD)


def run_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _low_stock_job(spark, data_dir).tables["alerts"]


def run_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    low = _low_stock_job(spark, data_dir).tables
    return jobs.run_counts(run_demand_forecast_report(spark, data_dir), low["records_fetched"], low["alerts"])


def run_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.report_tables(load_store(spark, data_dir), _out(spark, "reports"), P.AS_OF, P.REPORT_DATE)


def run_sales_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sales_report_backfill(load_store(spark, data_dir), _out(spark, "backfill"), P.RANGE_FIRST,
                                      P.RANGE_LAST, P.AS_OF, P.TOP_K)


def run_store_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.store_tables_load(spark, data_dir, _out(spark, "curated"))


def run_feed_stock_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every stored response into a current-stock table, then merge them again (a no-op)."""
    table = stock_table.CurrentStockTable(_out(spark, "current_stock"))
    records = feed.feed_products(_feed(spark, data_dir))
    table.merge(records)
    table.merge(records)
    return table.read(spark)


# --- streaming ----------------------------------------------------------------------------------------

def run_low_stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_stock_stream.run_low_stock_stream(spark, data_dir, _out(spark, "low_stock_stream"),
                                                 P.LOW_STOCK_THRESHOLD)


def _arriving(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and order headers as streams."""
    return (low_stock_stream.read_stream(spark, table_path(data_dir, "order_items"), ORDER_ITEMS),
            low_stock_stream.read_stream(spark, table_path(data_dir, "shop_orders"), SHOP_ORDERS))


def run_daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, "daily_revenue_stream")
    query = daily_revenue_stream.start_daily_revenue_stream(*_arriving(spark, data_dir), out, f"{out}/_checkpoint",
                                                            trigger={"availableNow": True})
    query.awaitTermination()
    return daily_revenue_stream.read_daily_revenue(spark, out, read_table(spark, data_dir, "products"))


# --- history-wide figures ---------------------------------------------------------------------------

def run_approx_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_orders(load_store(spark, data_dir))


def run_approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(load_store(spark, data_dir))


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.forecast_backtest(load_store(spark, data_dir), P.BACKTEST_FIRST, P.BACKTEST_LAST,
                                      P.LOOKBACK_DAYS, P.HORIZON, P.WINDOW)


def run_anomaly_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, "anomaly_alert_stream")
    query = anomaly_alert_stream.start_anomaly_alert_stream(*_arriving(spark, data_dir), out, f"{out}/_checkpoint",
                                                            P.Z_THRESHOLD, trigger={"availableNow": True})
    query.awaitTermination()
    return anomaly_alert_stream.read_alerts(spark, out, read_table(spark, data_dir, "products"))
