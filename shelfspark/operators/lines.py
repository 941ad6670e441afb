"""Order lines: the join of order lines to their orders and products, and its filters.

Every report reads the store through :func:`order_lines`.  Filters on the order
timestamp are applied to the orders side before the join, so they reach the
Parquet scan of ``shop_orders``; at run time adaptive execution broadcasts the
filtered orders when they are small (one day, 90 days) so the large
``order_items`` scan is never shuffled, and splits the hot product's partition
when the product side is too large to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.temporal import day_bounds, lookback_cutoff
from shelfspark.sources.store import Store

LINE_COLUMNS = ["line_id", "order_id", "order_date", "customer_name", "status", "product_id",
                "product_name", "sku", "quantity", "unit_price"]
#: Parts into which the lines of a best seller are dealt where they meet the catalog.
PARTS = 32
#: A best seller has more than one in this many of all order lines.
FREQUENT_SHARE = 1000


def day_filter(orders: DataFrame, day: dt.date | str, column: str = "order_date") -> DataFrame:
    """Rows with ``day`` 00:00:00 <= column < next day 00:00:00 on the naive timestamp."""
    start, end = day_bounds(day)
    return orders.where((F.col(column) >= start) & (F.col(column) < end))


def lookback_filter(orders: DataFrame, as_of: dt.datetime | str, days: int | None,
                    column: str = "order_date") -> DataFrame:
    """Rows at or after ``as_of`` minus ``days`` days (time of day kept, no upper bound).

    ``days=None`` keeps the whole history.
    """
    if days is None:
        return orders
    return orders.where(F.col(column) >= lookback_cutoff(as_of, days))


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price as a double, not rounded."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast("double") * p.cast("double")).alias("line_total")


def sale_date(order_date: Column | str = "order_date") -> Column:
    """Date part of the naive order timestamp."""
    c = F.col(order_date) if isinstance(order_date, str) else order_date
    return F.to_date(c).alias("sale_date")


def items_with_orders(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Order lines joined to their order header only (no product columns).

    Aggregations by product group these rows first and attach the catalog after,
    so the product join works on one row per product (or product-day) rather than
    on every line, and the hot product never meets the join as millions of rows.
    """
    o = (orders if orders is not None else store.orders).select(
        F.col("id").alias("order_id"), "order_date", "customer_name", "status")
    i = store.items.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price")
    return i.join(o, "order_id")


def best_sellers(store: Store) -> list[int]:
    """Products with more than one in ``FREQUENT_SHARE`` of all order lines, so fewer than that many."""
    lines = store.items.count()
    sold = store.items.groupBy("product_id").count()
    return [r.product_id for r in sold.where(F.col("product_id").isNotNull() & (F.col("count") * FREQUENT_SHARE > lines)).collect()]


def join_catalog(lines: DataFrame, catalog: DataFrame, frequent: list[int], how: str = "inner") -> DataFrame:
    """Join single order lines to ``catalog`` by product_id.

    ``frequent`` products stand there once per part, and their lines are dealt over the parts by
    order, so the lines of a best seller don't have to fit into one task.
    """
    is_frequent = F.col("product_id").isin(frequent)
    part = F.when(is_frequent, F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.explode(F.sequence(F.lit(0), F.when(is_frequent, PARTS - 1).otherwise(0)))
    return lines.withColumn("_part", part).join(catalog.withColumn("_part", parts), ["product_id", "_part"], how).drop("_part")


def with_known_product(lines: DataFrame, store: Store, whole_history: bool = False) -> DataFrame:
    """Keep lines whose product is in the catalog (a semi join: no catalog columns).

    Over the ``whole_history`` the lines of best sellers are spread over several tasks.
    """
    known = store.products.select(F.col("id").alias("product_id"))
    if whole_history:
        return join_catalog(lines, known, best_sellers(store), "left_semi")
    return lines.join(known, "product_id", "left_semi")


def attach_products(df: DataFrame, store: Store) -> DataFrame:
    """Inner join to the catalog, adding product_name and sku; unknown products drop out."""
    p = store.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku")
    return df.join(p, "product_id")


def order_lines(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Inner join of order lines to their order and product.

    ``orders`` lets a caller pass a filtered order table (a day, a lookback) so
    the filter is applied before the join.  Lines whose order or product is absent
    are dropped; two lines of one product in one order stay two rows.
    """
    o = (orders if orders is not None else store.orders).select(
        F.col("id").alias("order_id"), "order_date", "customer_name", "status")
    i = store.items.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price")
    p = store.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku")
    frequent = best_sellers(store) if orders is None else []
    return join_catalog(i.join(o, "order_id"), p, frequent).select(*LINE_COLUMNS)


def order_lines_for_date(store: Store, report_date: dt.date | str) -> DataFrame:
    """One day's lines with customer name and line total: the report's raw sheet."""
    lines = order_lines(store, day_filter(store.orders, report_date))
    return lines.select("order_id", "order_date", "customer_name", "product_id", "product_name",
                        "sku", "quantity", "unit_price", line_total())


def sales_history(store: Store, as_of: dt.datetime | str, days: int | None = 90) -> DataFrame:
    """Lines in the lookback window without prices: the input of the demand forecast."""
    lines = order_lines(store, lookback_filter(store.orders, as_of, days))
    return lines.select("order_date", "product_id", "product_name", "sku", "quantity", sale_date())


def recent_order_lines(store: Store, as_of: dt.datetime | str, days: int | None = 90) -> DataFrame:
    """Lines in the lookback window with prices, line totals and sale dates."""
    lines = order_lines(store, lookback_filter(store.orders, as_of, days))
    return lines.select("order_id", "order_date", "product_id", "product_name", "sku", "quantity",
                        "unit_price", line_total(), sale_date())


def orphan_order_lines(store: Store) -> DataFrame:
    """Order lines whose order or product is absent from the extract.

    Its count plus the count of :func:`order_lines` equals the count of order lines.
    """
    i = store.items.select("id", "order_id", "product_id")
    o = store.orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_has_order")).distinct()
    p = store.products.select(F.col("id").alias("product_id"), F.lit(True).alias("_has_product")).distinct()
    joined = i.join(o, "order_id", "left").join(p, "product_id", "left")
    no_order = F.col("_has_order").isNull()
    no_product = F.col("_has_product").isNull()
    missing = (F.when(no_order & no_product, "both").when(no_order, "order").otherwise("product"))
    return joined.where(no_order | no_product).select("id", "order_id", "product_id", missing.alias("missing"))


def orders_without_lines(store: Store) -> DataFrame:
    """Orders that have no order lines; they count in no revenue or order total."""
    item_orders = store.items.select(F.col("order_id").alias("id"))
    return (store.orders.join(item_orders, "id", "left_anti")
            .select("id", "order_date", "status", "total_amount"))
