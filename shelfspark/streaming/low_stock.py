"""Streaming low-stock check: every stored feed response yields its alerts as it arrives.

Stored responses are read as a file stream; each micro-batch is parsed once,
then its alerts and its rejected records are appended to two tables.  There is no
watermark and no state: a late response (fetched before ones already seen) is
processed like any other, and a response stored twice alerts twice.
``detected_at`` is the time the micro-batch was processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators.stock import ALERT_COLUMNS, flag_low
from shelfspark.schemas import FEED_RESPONSES
from shelfspark.sources.feed import feed_products
from shelfspark.sources.store import table_path
from shelfspark.streaming.sinks import read_batches, write_batch

REJECT_COLUMNS = ["response_id", "fetched_at", "position", "id", "name", "sku", "reason"]


def read_stream(spark: SparkSession, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``table``, which is a folder or a single file.

    Spark streams a single file only by a pattern, so the last character is written as one.
    """
    table = table.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def start_low_stock_stream(responses: DataFrame, out_dir: str, checkpoint: str, threshold: int = 10,
                           trigger: dict | None = None) -> StreamingQuery:
    """Run the low-stock check on every arriving response; ``trigger`` defaults to every 30 minutes."""
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        records = feed_products(batch).persist()
        write_batch(flag_low(records, threshold, F.localtimestamp()).select(*ALERT_COLUMNS), f"{out}/alerts", batch_id)
        rejects = records.where(F.col("stock_issue").isNotNull()).withColumnRenamed("stock_issue", "reason")
        write_batch(rejects.select(*REJECT_COLUMNS), f"{out}/rejects", batch_id)
        records.unpersist()

    writer = responses.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 minutes"}))
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/alerts").select(*ALERT_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/rejects").select(*REJECT_COLUMNS)


def run_low_stock_stream(spark: SparkSession, data_dir: str, out_dir: str, threshold: int = 10) -> DataFrame:
    """Process every stored response available now, then return all alerts written so far."""
    stream = read_stream(spark, table_path(data_dir, "feed_responses"), FEED_RESPONSES)
    query = start_low_stock_stream(stream, out_dir, f"{out_dir.rstrip('/')}/_checkpoint", threshold,
                                   trigger={"availableNow": True})
    query.awaitTermination()
    return read_alerts(spark, out_dir)

