"""A current-stock table keyed by product id, merged from feed readings.

Each merge writes a new version folder ``<path>/version=<n>`` holding, per id, the
reading with the greatest (fetched_at, response_id, position) among the previous
version and the new readings.  A late response older than the current reading
does not replace it and a repeated response changes nothing, so merging is
idempotent and the result does not depend on the order or batching of merges.
Versions are never rewritten in place: a failed merge leaves the previous
version as the current one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per id the reading with the greatest (fetched_at, response_id, position); all state columns."""
    key = F.struct("fetched_at", "response_id", "position")
    value = F.struct(*[c for c in STATE_SCHEMA.fieldNames() if c != "id"])
    best = readings.groupBy("id").agg(F.max_by(value, key).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in STATE_SCHEMA.fieldNames() if c != "id"])


class CurrentStockTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _versions(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = re.fullmatch(r"version=(\d+)", status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def state(self, spark: SparkSession) -> DataFrame:
        versions = self._versions(spark)
        if not versions:
            return spark.createDataFrame([], STATE_SCHEMA)
        return spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}/version={versions[-1]:06d}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: id, name, sku, stock_quantity, fetched_at."""
        return self.state(spark).select("id", "name", "sku", "stock_quantity", "fetched_at")

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert usable feed records (from ``feed_products``) and return the new current table."""
        spark = records.sparkSession
        usable = records.where(F.col("id").isNotNull() & F.col("stock_issue").isNull()).select(
            *STATE_SCHEMA.fieldNames())
        merged = latest_readings(self.state(spark).unionByName(usable))
        versions = self._versions(spark)
        nxt = (versions[-1] + 1) if versions else 1
        merged.write.mode("overwrite").parquet(f"{self.path}/version={nxt:06d}")
        return self.read(spark)
