"""Continuous anomaly alerts: high-quantity lines and revenue spikes raised as order lines arrive.

Orders and order lines are read as streams and joined as both arrive.  Each micro-batch updates two
tables of sums (:mod:`shelfspark.streaming.keyed_sums`) and scores only what it brought:

- per product, the exact quantity moments (count, sum, sum of squares) of every line
  seen so far; each new line is scored against its product's moments, itself included;
- per product and sale day, the revenue; each day the batch touched is scored against the
  product's days so far.

Alerts go to their own ``batch_id=<n>`` folder, so a batch replayed after a failure rewrites
exactly what it wrote before.  Moments combine map-side, so the hot product adds one row per task
to the merge however many of its lines a batch holds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.numeric import exact_moments, from_micros, line_micros, line_rest
from shelfspark.functions.text import quantity_detail, revenue_detail
from shelfspark.operators.anomalies import revenue_moments
from shelfspark.streaming.arrivals import lines_and_orders, lines_with_orders
from shelfspark.streaming.keyed_sums import KeyedSums
from shelfspark.streaming.sinks import read_batches, write_batch

ALERT_COLUMNS = ["anomaly_type", "product_id", "order_id", "order_date", "quantity", "sale_date", "daily_revenue",
                 "z_score", "detail"]


def _quantities(out: str) -> KeyedSums:
    return KeyedSums(f"{out}/state/quantity", {"product_id": "long"}, {"n": "long", "s1": "long", "s2": "decimal(38,0)"})


def _days(out: str) -> KeyedSums:
    return KeyedSums(f"{out}/state/days", {"product_id": "long", "sale_date": "date"},
                     {"revenue_micros": "long", "rest": "double"})


def high_quantities(batch: DataFrame, quantities: KeyedSums, batch_id: int, threshold: float) -> DataFrame:
    """Alerts for lines of the batch, scored against all lines of their product so far."""
    q = F.col("quantity")
    sums = quantities.add(batch.groupBy("product_id").agg(
        F.count("*").alias("n"), F.sum(q.cast("long")).alias("s1"),
        F.sum(q.cast("decimal(38,0)") * q.cast("decimal(38,0)")).alias("s2")), batch_id)
    mean, std = exact_moments(F.col("n"), F.col("s1"), F.col("s2"))
    stats = sums.where(F.col("n") >= 2).select("product_id", mean.alias("mean"), std.alias("std")).where(F.col("std") > 0)
    lines = batch.join(stats, "product_id")
    z = (F.col("quantity").cast("double") - F.col("mean")) / F.col("std")
    return lines.withColumn("z_score", z).where(F.col("z_score") > F.lit(float(threshold))).select(
        F.lit("High Quantity Order").alias("anomaly_type"), "product_id", "order_id", "order_date", "quantity",
        F.lit(None).cast("date").alias("sale_date"), F.lit(None).cast("double").alias("daily_revenue"), "z_score",
        quantity_detail(F.col("quantity"), F.col("mean"), F.col("std"), F.col("z_score")).alias("detail"))


def revenue_spikes(batch: DataFrame, days: KeyedSums, batch_id: int, threshold: float) -> DataFrame:
    """Alerts for the product days that the batch touched, scored against all days of their product so far."""
    touched = batch.groupBy("product_id", F.to_date("order_date").alias("sale_date")).agg(
        F.sum(line_micros()).alias("revenue_micros"), F.sum(line_rest()).alias("rest"))
    all_days = days.add(touched, batch_id).withColumn("daily_revenue", from_micros("revenue_micros", "rest"))
    stats = revenue_moments(all_days)
    scored = all_days.join(touched.select("product_id", "sale_date"), ["product_id", "sale_date"], "left_semi").join(stats, "product_id")
    scored = scored.withColumn("z_score", (F.col("daily_revenue") - F.col("mean")) / F.col("std"))
    return scored.where(F.col("z_score") > F.lit(float(threshold))).select(
        F.lit("Sales Spike").alias("anomaly_type"), "product_id", F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"), F.lit(None).cast("int").alias("quantity"),
        "sale_date", "daily_revenue", "z_score",
        revenue_detail(F.col("daily_revenue"), F.col("mean"), F.col("std"), F.col("z_score")).alias("detail"))


def start_anomaly_alert_stream(items: DataFrame, orders: DataFrame, out_dir: str, checkpoint: str,
                               threshold: float = 3.0, trigger: dict | None = None) -> StreamingQuery:
    """``items`` and ``orders`` are streams of order lines and order headers."""
    out = out_dir.rstrip("/")
    quantities, days = _quantities(out), _days(out)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = lines_with_orders(batch, batch_id, f"{out}/arrived").persist(StorageLevel.DISK_ONLY)
        alerts = high_quantities(lines, quantities, batch_id, threshold).unionByName(
            revenue_spikes(lines, days, batch_id, threshold))
        write_batch(alerts.select(*ALERT_COLUMNS), f"{out}/alerts", batch_id)
        lines.unpersist()

    writer = lines_and_orders(items, orders).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def read_alerts(spark: SparkSession, out_dir: str, products: DataFrame) -> DataFrame:
    """All alerts so far for products in the catalog."""
    known = products.select(F.col("id").alias("product_id"))
    return read_batches(spark, f"{out_dir.rstrip('/')}/alerts").join(known, "product_id", "left_semi").select(
        *ALERT_COLUMNS, "batch_id")
