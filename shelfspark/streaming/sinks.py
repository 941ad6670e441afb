"""Exactly-once micro-batch sinks.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite: when
a batch is replayed after a failure (same id, same input, as recorded in the
checkpoint), it replaces its own earlier partial output instead of adding to it, so
no arrived row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All batches of an append table (``batch_id`` is a partition column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path)
