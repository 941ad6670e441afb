"""Revenue and units per product and sale day, kept up to date as orders and their lines arrive.

Each micro-batch adds its sums to a table with one row per product and sale date
(:mod:`shelfspark.streaming.keyed_sums`), so a line for an old date updates that date.  Buckets go by
date: a day's lines touch few of them, and a best seller's days are summed in many tasks.  Lines of
products that the catalog lacks are kept too and show once the product is there.  Money is summed in
whole micro-units, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.numeric import from_micros, line_micros, line_rest
from shelfspark.operators.lines import sale_date
from shelfspark.streaming.arrivals import lines_and_orders, lines_with_orders
from shelfspark.streaming.keyed_sums import KeyedSums


def _table(out_dir: str) -> KeyedSums:
    return KeyedSums(f"{out_dir.rstrip('/')}/daily_revenue", {"sale_date": "date", "product_id": "long"},
                     {"units_sold": "long", "revenue_micros": "long", "rest": "double"})


def start_daily_revenue_stream(items: DataFrame, orders: DataFrame, out_dir: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """``items`` and ``orders`` are streams of order lines and order headers."""
    table = _table(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = lines_with_orders(batch, batch_id, f"{out_dir.rstrip('/')}/arrived")
        table.add(lines.select("product_id", sale_date(), F.col("quantity").cast("long").alias("units_sold"),
                               line_micros().alias("revenue_micros"), line_rest().alias("rest")), batch_id)

    writer = lines_and_orders(items, orders).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_daily_revenue(spark: SparkSession, out_dir: str, products: DataFrame) -> DataFrame:
    """The current table: sale_date, product_id, units_sold and revenue of all products in the catalog."""
    known = products.select(F.col("id").alias("product_id"))
    return _table(out_dir).read(spark).join(known, "product_id", "left_semi").select(
        "sale_date", "product_id", "units_sold", from_micros("revenue_micros", "rest").alias("revenue"))
