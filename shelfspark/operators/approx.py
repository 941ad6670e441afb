"""Fast dashboard figures over the whole order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.lines import items_with_orders, sale_date, with_known_product
from shelfspark.sources.store import Store


def approx_daily_orders(store: Store, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders with lines per sale day (HyperLogLog++, relative error ``rsd``).

    Each task folds its order ids into a fixed-size sketch per day, so the shuffle
    carries sketches rather than ids; at ``rsd=0.01`` an estimate is off by more than
    5% with negligible probability, and small days are counted exactly.
    """
    lines = with_known_product(items_with_orders(store), store, whole_history=True)
    return (lines.groupBy(sale_date().alias("sale_date"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate")))


def approx_top_products(store: Store, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold (lines with quantity > 0).

    Per-product sums combine map-side, so each task ships at most one row per
    product and the hot product costs no more than any other; the sums are exact, so
    the reported set and estimates meet any error bound.  The total is a scalar
    subquery over the same rows.
    """
    lines = with_known_product(items_with_orders(store), store, whole_history=True).where(F.col("quantity") > 0)
    per_product = lines.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    total = lines.select(F.sum(F.col("quantity").cast("long"))).scalar()
    return (per_product.where(F.col("units").cast("double") >= F.lit(float(share)) * total.cast("double"))
            .select("product_id", F.col("units").cast("double").alias("units_estimate")))
