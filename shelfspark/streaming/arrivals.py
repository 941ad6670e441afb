"""Order lines as a stream, each joined to its order, whichever of the two arrives first.

Lines and orders arrive in one stream.  What has arrived is kept as a table of files
(:mod:`shelfspark.streaming.keyed_sums`), in buckets of neighbouring order ids: a line that comes
before its order waits there, and an order that arrives alone releases its lines.  A micro-batch
reads and rewrites only the buckets of its own orders, and joins them as any two tables are joined,
so a large first batch needs no more memory than a small one.  Since a line may follow its order at
any time, nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.streaming.keyed_sums import BucketedRows

#: Orders with neighbouring ids share a bucket in blocks of 2 ** BLOCK_BITS, dealt over BUCKETS in turn.
BLOCK_BITS, BUCKETS = 12, 256

_LINE = {"product_id": "long", "quantity": "int", "unit_price": "double"}
_ORDER = {"order_date": "timestamp_ntz"}


def lines_and_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One stream of the rows of both, for :func:`lines_with_orders`."""
    lines = items.select("order_id", *_LINE, F.lit(True).alias("is_line"))
    placed = orders.select(F.col("id").alias("order_id"), *_ORDER, F.lit(False).alias("is_line"))
    return lines.unionByName(placed, allowMissingColumns=True).where(F.col("order_id").isNotNull())


def lines_with_orders(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The lines that ``batch`` completes, with their order_date; ``path`` keeps what has arrived so far."""
    bucket = F.pmod(F.shiftright("order_id", BLOCK_BITS), F.lit(BUCKETS))
    kept = BucketedRows(path, {"order_id": "long", **_LINE, **_ORDER, "is_line": "boolean", "arrived": "long"}, bucket)
    rows = kept.add(batch.withColumn("arrived", F.lit(batch_id).cast("long")), batch_id)
    lines = rows.where("is_line").select("order_id", *_LINE, "arrived")
    placed = rows.where(~F.col("is_line")).select("order_id", *_ORDER, F.col("arrived").alias("placed"))
    return lines.join(placed, "order_id").where(F.greatest("arrived", "placed") == batch_id).drop("arrived", "placed")
