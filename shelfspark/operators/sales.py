"""Daily sales: revenue, order counts, average order value and best sellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.numeric import from_micros, line_micros, line_rest, round_half_even, round_scaled_even
from shelfspark.functions.temporal import as_date, date_lit, ntz
from shelfspark.operators.lines import attach_products, day_filter, items_with_orders, sale_date, with_known_product
from shelfspark.sources.store import Store


def _day_lines(store: Store, report_date) -> DataFrame:
    """The day's lines that survive the catalog join, without catalog columns."""
    return with_known_product(items_with_orders(store, day_filter(store.orders, report_date)), store)


def kpis_of(lines: DataFrame) -> DataFrame:
    """Revenue (2 decimals, rounded from the exact double) and distinct orders of ``lines``.

    An empty input still gives one row: 0.0 and 0.
    """
    agg = lines.agg(F.sum(line_micros()).alias("revenue"), F.sum(line_rest()).alias("rest"),
                    F.count_distinct("order_id").alias("orders"))
    return agg.select(round_half_even(F.coalesce(from_micros("revenue", "rest"), F.lit(0.0)), 2).alias("total_revenue"),
                      F.col("orders").cast("long").alias("total_orders"))


def sales_kpis(store: Store, report_date: dt.date | str) -> DataFrame:
    """One row: total_revenue, total_orders for ``report_date``."""
    return kpis_of(_day_lines(store, report_date))


def summary_of(kpis: DataFrame, report_date, as_of) -> DataFrame:
    """Add report_date, average order value (of the rounded revenue) and generated_at."""
    avg = F.coalesce(F.try_divide(F.col("total_revenue"), F.col("total_orders").cast("double")), F.lit(0.0))
    return kpis.select(date_lit(report_date).alias("report_date"), "total_revenue", "total_orders",
                       round_half_even(avg, 2).alias("avg_order_value"), ntz(as_of).alias("generated_at"))


def sales_summary(store: Store, report_date: dt.date | str, as_of: dt.datetime | str) -> DataFrame:
    """The summary row of the daily sales report."""
    return summary_of(sales_kpis(store, report_date), report_date, as_of)


def product_totals(lines: DataFrame, store: Store, keys: tuple[str, ...] = ()) -> DataFrame:
    """Units and unrounded revenue per product (and ``keys``), catalog columns attached after."""
    agg = (lines.groupBy(*keys, "product_id")
           .agg(F.sum("quantity").cast("long").alias("units_sold"),
                F.sum(line_micros()).alias("revenue_micros"), F.sum(line_rest()).alias("rest"))
           .withColumn("revenue", from_micros("revenue_micros", "rest")))
    return attach_products(agg, store).select(*keys, "product_id", "product_name", "sku", "units_sold", "revenue")


def product_sales(store: Store, report_date: dt.date | str) -> DataFrame:
    """Units and revenue per product over one day's lines (grouped by id, never by name)."""
    lines = items_with_orders(store, day_filter(store.orders, report_date))
    return product_totals(lines, store)


def rank_products(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest unrounded revenues, ties by product_id; revenue rounded after ranking."""
    top = totals.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    return top.select("product_id", "product_name", "sku", "units_sold",
                      round_scaled_even("revenue", 2).alias("revenue"))


def top_products(store: Store, report_date: dt.date | str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of one day (planned as a distributed top-k)."""
    return rank_products(product_sales(store, report_date), k)


def _range_orders(store: Store, first, last) -> DataFrame:
    start = ntz(as_date(first))
    end = ntz(as_date(last) + dt.timedelta(days=1))
    return store.orders.where((F.col("order_date") >= start) & (F.col("order_date") < end))


def top_products_range(store: Store, first: dt.date | str, last: dt.date | str, k: int = 10) -> DataFrame:
    """The ``k`` best sellers by revenue over the dates ``first`` .. ``last`` inclusive."""
    totals = product_totals(items_with_orders(store, _range_orders(store, first, last)), store)
    top = totals.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_name", "sku", "units_sold",
                      round_scaled_even("revenue", 2).alias("revenue"))


def top_products_by_day(store: Store, first: dt.date | str, last: dt.date | str, k: int = 10,
                        lines: DataFrame | None = None) -> DataFrame:
    """The ``k`` best sellers of every day in the range; ``lines`` are its order lines where they are at hand.

    ``row_number() <= k`` over a window per day is planned with a partial
    window-group limit before the shuffle, so each map task ships at most ``k``
    rows per day and no day's products ever gather in one task whole.
    """
    if lines is None:
        lines = items_with_orders(store, _range_orders(store, first, last))
    totals = product_totals(lines.withColumn("sale_date", sale_date()), store, keys=("sale_date",))
    w = Window.partitionBy("sale_date").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("sale_date").alias("report_date"), F.col("rank").cast("int").alias("rank"),
                         "product_id", "product_name", "sku", "units_sold",
                         round_scaled_even("revenue", 2).alias("revenue"))


def top_products_by_week(store: Store, k: int = 10) -> DataFrame:
    """The ``k`` best sellers of every ISO week of the history; a week across New Year is one week."""
    monday = F.trunc(sale_date(), "week").alias("week_start")
    totals = product_totals(items_with_orders(store).withColumn("week_start", monday), store, keys=("week_start",))
    w = Window.partitionBy("week_start").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # An ISO week belongs to the year of its Thursday.
    iso_week = F.format_string("%d-W%02d", F.year(F.date_add("week_start", 3)), F.weekofyear("week_start"))
    return ranked.select("week_start", iso_week.alias("iso_week"), F.col("rank").cast("int").alias("rank"),
                         "product_id", "product_name", "sku", "units_sold",
                         round_scaled_even("revenue", 2).alias("revenue"))


def revenue_audit(store: Store) -> DataFrame:
    """Orders, entered totals and line revenue per month and order status.

    The sales reports count lines whatever their order's status; this shows how much of
    that revenue is cancelled or refunded, and how far the entered totals differ from it.
    Lines are summed per order first, so an order's entered total counts once.
    """
    lines = with_known_product(store.items, store, whole_history=True)
    per_order = lines.groupBy(F.col("order_id").alias("id")).agg(F.sum(line_micros()).alias("micros"),
                                                                 F.sum(line_rest()).alias("rest"))
    status = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", ""))
    orders = store.orders.select(
        "id", F.trunc(sale_date(), "month").alias("month"), "total_amount",
        F.when(status.isNull() | (status == ""), F.lit("unknown")).otherwise(status).alias("status"))
    return orders.join(per_order, "id", "left").groupBy("month", "status").agg(
        F.count("*").alias("orders"), F.sum(F.col("total_amount").cast("double")).alias("entered_total"),
        F.coalesce(from_micros(F.sum("micros"), F.sum("rest")), F.lit(0.0)).alias("line_revenue"))


def sales_report_backfill(store: Store, first: dt.date | str, last: dt.date | str,
                          as_of: dt.datetime | str, lines: DataFrame | None = None) -> DataFrame:
    """The daily summary row for every date of the range, empty days included.

    ``lines`` are the range's order lines with known products, where they are at hand.

    Lines are first reduced to one row per (day, order) on the join's own
    partitioning by order id, then to one row per day; the calendar of the range
    is generated from its bounds, so every date gets a row.
    """
    if lines is None:
        lines = with_known_product(items_with_orders(store, _range_orders(store, first, last)), store)
    per_order = (lines.groupBy("order_id", sale_date().alias("report_date"))
                 .agg(F.sum(line_micros()).alias("revenue"), F.sum(line_rest()).alias("rest")))
    per_day = per_order.groupBy("report_date").agg(from_micros(F.sum("revenue"), F.sum("rest")).alias("revenue"),
                                                  F.count("*").alias("orders"))
    spark = store.orders.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last))).alias("report_date"))
    filled = calendar.join(per_day, "report_date", "left")
    total = round_half_even(F.coalesce("revenue", F.lit(0.0)), 2)
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    kpis = filled.select("report_date", total.alias("total_revenue"), orders.alias("total_orders"))
    avg = F.coalesce(F.try_divide(F.col("total_revenue"), F.col("total_orders").cast("double")), F.lit(0.0))
    return kpis.select("report_date", "total_revenue", "total_orders",
                       round_half_even(avg, 2).alias("avg_order_value"), ntz(as_of).alias("generated_at"))
