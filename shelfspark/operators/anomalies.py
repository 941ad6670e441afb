"""Anomaly detectors: unusually large order lines, negative stock and daily revenue spikes.

Z-scores use the mean and sample standard deviation of the product's values, the
scored value included; products with fewer than two values or no spread are not
scored.  Tests are one-sided and strict (``z > threshold``).

Order-line statistics are a per-product aggregate joined back to the lines, not a
window: the aggregate combines map-side, so the product that sits on a tenth of all
lines is reduced in every task before the shuffle.  For the join back, frequent products
(see ``FREQUENT_SHARE``) have their statistics ``SALTS`` times, and their lines are spread
over them, so they never meet in one task.  The quantity moments are exact integer sums, so the mean and
deviation do not depend on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numeric import MICROS, exact_moments, from_micros, line_micros, line_rest
from shelfspark.functions.temporal import iso_micros
from shelfspark.functions.text import pad_right, python_str, quantity_detail, revenue_detail, stock_detail
from shelfspark.operators.lines import attach_products, items_with_orders, lookback_filter, sale_date
from shelfspark.schemas import ANOMALY_COLUMNS
from shelfspark.sources.store import Store

HIGH_QUANTITY = "High Quantity Orders"
NEGATIVE_STOCK = "Negative Stock"
SALES_SPIKES = "Sales Spikes"
CATEGORIES = (HIGH_QUANTITY, NEGATIVE_STOCK, SALES_SPIKES)
#: Parts into which the lines of a frequent product are spread where they meet its statistics.
SALTS = 32
#: A product is frequent with more than one in this many of the scored lines, so fewer products than this are.
FREQUENT_SHARE = 1000


def _known(df: DataFrame, store: Store) -> DataFrame:
    return df.join(store.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def recent_lines_by_id(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Lookback lines joined to their orders, without catalog columns."""
    return items_with_orders(store, lookback_filter(store.orders, as_of, days))


def quantity_stats(lines: DataFrame) -> DataFrame:
    """Per product: line count, mean and sample deviation of quantity, from exact sums.

    Only products with at least two lines and a positive deviation are returned.
    """
    q = F.col("quantity")
    sums = lines.groupBy("product_id").agg(
        F.count("*").alias("n"),
        F.sum(q.cast("long")).alias("s1"),
        F.sum(q.cast("decimal(20,0)") * q.cast("decimal(20,0)")).alias("s2"))
    mean, std = exact_moments(F.col("n"), F.col("s1"), F.col("s2"))
    return (sums.where(F.col("n") >= 2).select("product_id", "n", mean.alias("mean_quantity"), std.alias("std_quantity"))
            .where(F.col("std_quantity") > 0))


def scored_lines(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Lookback lines of catalog products with their product's quantity z-score."""
    lines = recent_lines_by_id(store, as_of, days)
    stats = _known(quantity_stats(lines), store)
    is_frequent = F.col("n") * FREQUENT_SHARE > stats.agg(F.sum("n")).scalar()
    frequent = stats.where(is_frequent).select("product_id", F.lit(SALTS).alias("parts"))
    salted = lines.join(F.broadcast(frequent), "product_id", "left").withColumn(
        "salt", F.pmod(F.xxhash64("line_id"), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")
    salts = F.explode(F.sequence(F.lit(0), F.when(is_frequent, F.lit(SALTS - 1)).otherwise(0))).alias("salt")
    scored = salted.join(stats.select("*", salts).drop("n"), ["product_id", "salt"]).drop("salt")
    z = (F.col("quantity").cast("double") - F.col("mean_quantity")) / F.col("std_quantity")
    return scored.withColumn("z_score", z)


def group_zscore(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """line_id, product_id, quantity, mean_quantity, std_quantity, z_score per scored line."""
    return scored_lines(store, as_of, days).select("line_id", "product_id", "quantity", "mean_quantity",
                                                   "std_quantity", "z_score")


def high_quantity_from_scored(scored: DataFrame, store: Store, threshold: float) -> DataFrame:
    flagged = scored.where(F.col("z_score") > F.lit(float(threshold)))
    return attach_products(flagged, store).select(
        "order_id", "order_date", "product_id", "product_name", "sku", "quantity", "z_score",
        F.lit("High Quantity Order").alias("anomaly_type"),
        quantity_detail(F.col("quantity"), F.col("mean_quantity"), F.col("std_quantity"), F.col("z_score"))
        .alias("detail"))


def high_quantity_orders(store: Store, as_of, days: int | None = 90, threshold: float = 3.0) -> DataFrame:
    """Lines whose quantity z-score within the product exceeds ``threshold``."""
    return high_quantity_from_scored(scored_lines(store, as_of, days), store, threshold)


def daily_revenue_by_id(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """product_id, sale_date, daily_revenue (unrounded) for days with sales; catalog products only."""
    lines = recent_lines_by_id(store, as_of, days)
    per_day = lines.groupBy("product_id", sale_date().alias("sale_date")).agg(
        F.sum(line_micros()).alias("revenue_micros"), F.sum(line_rest()).alias("rest"))
    return _known(per_day, store).withColumn("daily_revenue", from_micros("revenue_micros", "rest"))


def daily_revenue(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Revenue per product and sale day in the lookback, days with sales only."""
    return attach_products(daily_revenue_by_id(store, as_of, days), store).select(
        "sale_date", "product_id", "product_name", "sku", "daily_revenue")


def revenue_moments(daily: DataFrame) -> DataFrame:
    """Per product: mean and sample deviation of ``daily_revenue`` (``mean``, ``std``), where there is any spread.

    Whole micro-units are summed exactly.  Where a product has finer prices, its moments are those of
    the revenue itself, and a spread that rounding alone can make counts as none.
    """
    m, revenue = F.col("revenue_micros").cast("decimal(38,0)"), F.col("daily_revenue")
    sums = daily.groupBy("product_id").agg(
        F.count("*").alias("n"), F.sum("revenue_micros").alias("s1"), F.sum(m * m).alias("s2"),
        F.bool_or(F.col("rest") != 0).alias("finer"), F.avg(revenue).alias("average"), F.stddev_samp(revenue).alias("spread"))
    mean, std = exact_moments(F.col("n"), F.col("s1"), F.col("s2"), float(MICROS))
    spread = F.when(F.col("spread") > F.abs("average") * 1e-9, F.col("spread")).otherwise(0.0)
    return sums.where(F.col("n") >= 2).select(
        "product_id", F.when(F.col("finer"), F.col("average")).otherwise(mean).alias("mean"),
        F.when(F.col("finer"), spread).otherwise(std).alias("std")).where(F.col("std") > 0)


def scored_days(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Product days with the z-score of their revenue among the product's days with sales.

    Moments are taken over product days, far fewer than lines, and joined back to them.
    """
    daily = daily_revenue_by_id(store, as_of, days)
    return daily.join(revenue_moments(daily), "product_id").withColumn(
        "z_score", (F.col("daily_revenue") - F.col("mean")) / F.col("std"))


def sales_spikes_from_scored(scored: DataFrame, store: Store, threshold: float) -> DataFrame:
    flagged = scored.where(F.col("z_score") > F.lit(float(threshold)))
    return attach_products(flagged, store).select(
        "sale_date", "product_id", "product_name", "sku", "daily_revenue", "z_score",
        F.lit("Sales Spike").alias("anomaly_type"),
        revenue_detail(F.col("daily_revenue"), F.col("mean"), F.col("std"), F.col("z_score")).alias("detail"))


def sales_spikes(store: Store, as_of, days: int | None = 90, threshold: float = 3.0) -> DataFrame:
    """Product days whose revenue z-score exceeds ``threshold``; drops never flag."""
    return sales_spikes_from_scored(scored_days(store, as_of, days), store, threshold)


def product_stock(store: Store) -> DataFrame:
    """Current stock of every catalog product, unchanged."""
    return store.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku",
                                 "stock_quantity")


def negative_stock(store: Store, as_of) -> DataFrame:
    """Products with stock below zero (zero and null pass), labelled with a detail text."""
    return product_stock(store).where(F.col("stock_quantity") < 0).select(
        "product_id", "product_name", "sku", "stock_quantity",
        F.lit("Negative Stock").alias("anomaly_type"), stock_detail(F.col("stock_quantity")).alias("detail"),
        F.lit(iso_micros(as_of)).alias("detected_at"))


def anomaly_union(high_quantity: DataFrame, negative: DataFrame, spikes: DataFrame) -> DataFrame:
    """The three anomaly tables stacked by column name with their category, padded with nulls.

    Always the same 14 typed columns, whichever categories are empty.
    """
    parts = [high_quantity.withColumn("anomaly_category", F.lit(HIGH_QUANTITY)),
             negative.withColumn("anomaly_category", F.lit(NEGATIVE_STOCK)),
             spikes.withColumn("anomaly_category", F.lit(SALES_SPIKES))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ANOMALY_COLUMNS.fields])


def detect_anomalies(store: Store, as_of, days: int | None = 90, quantity_threshold: float = 3.0,
                     revenue_threshold: float = 3.0) -> DataFrame:
    """All three detectors over the lookback (``days=None``: the whole history), combined."""
    return anomaly_union(high_quantity_orders(store, as_of, days, quantity_threshold),
                         negative_stock(store, as_of),
                         sales_spikes(store, as_of, days, revenue_threshold))


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Rows per category (zero included) and a TOTAL, from one aggregation pass."""
    counts = anomalies.agg(*[F.count_if(F.col("anomaly_category") == c).alias(f"c{i}")
                             for i, c in enumerate(CATEGORIES)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(CATEGORIES))
    rows = counts.selectExpr(f"stack({len(CATEGORIES) + 1}, {pairs}, 'TOTAL', "
                             f"{' + '.join(f'c{i}' for i in range(len(CATEGORIES)))}) "
                             "as (anomaly_category, anomaly_count)")
    return rows.select("anomaly_category", F.col("anomaly_count").cast("long"))


def anomaly_messages(anomalies: DataFrame) -> DataFrame:
    """'↳ ' + product name padded to 20 code points + two spaces + detail, per anomaly."""
    message = F.concat(F.lit("↳ "), pad_right(python_str("product_name"), 20), F.lit("  "), python_str("detail"))
    return anomalies.select("anomaly_category", "product_id", message.alias("message"))


def anomaly_threshold_sweep(store: Store, as_of, days: int | None = 90,
                            thresholds: tuple[float, ...] = (2.0, 2.5, 3.0, 3.5, 4.0)) -> DataFrame:
    """Anomalies each threshold would flag, per detector, from one scoring pass per detector."""
    def counts(scored: DataFrame, category: str) -> DataFrame:
        agg = scored.agg(*[F.count_if(F.col("z_score") > F.lit(float(t))).alias(f"t{i}")
                           for i, t in enumerate(thresholds)])
        pairs = ", ".join(f"CAST({float(t)} AS DOUBLE), t{i}" for i, t in enumerate(thresholds))
        return agg.selectExpr(f"stack({len(thresholds)}, {pairs}) as (threshold, anomaly_count)").select(
            "threshold", F.lit(category).alias("anomaly_category"), F.col("anomaly_count").cast("long"))
    return counts(scored_lines(store, as_of, days), HIGH_QUANTITY).unionByName(
        counts(scored_days(store, as_of, days), SALES_SPIKES))

