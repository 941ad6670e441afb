"""Tables that micro-batches keep up to date, with rows in buckets.

A batch rewrites only the buckets it touches.  Every
bucket has two slots: a batch writes the slot that does not hold the newest earlier version, so the
version before it stays readable until the batch is done, and each write replaces the version before
that one.  A batch that is replayed after a failure starts from the same earlier version and writes
the same slot, so nothing is counted twice and the table does not grow with the number of batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BucketedRows:
    """Keeps all rows added; ``columns`` maps names to types and ``bucket`` gives each row's bucket."""

    def __init__(self, path: str, columns: dict[str, str], bucket: Column):
        self.path, self.columns, self.bucket = path.rstrip("/"), list(columns), bucket.cast("int")
        self._schema = ", ".join(f"{c} {t}" for c, t in {**columns, "version": "long", "bucket": "int", "slot": "int"}.items())

    def _exists(self, spark: SparkSession) -> bool:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    def _stored(self, spark: SparkSession) -> DataFrame:
        if not self._exists(spark):
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).parquet(self.path)

    @staticmethod
    def _newest(stored: DataFrame) -> DataFrame:
        return stored.groupBy("bucket").agg(F.max("version").alias("version"), F.max_by("slot", "version").alias("slot"))

    def _merged(self, rows: DataFrame) -> DataFrame:
        """What to keep of the earlier and the new rows of the touched buckets."""
        return rows

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table."""
        stored = self._stored(spark)
        return stored.join(F.broadcast(self._newest(stored)), ["bucket", "version", "slot"]).select(self.columns)

    def _write(self, rows: DataFrame, slot: Column, batch_id: int) -> None:
        rows.select(*self.columns, F.lit(batch_id).cast("long").alias("version"), "bucket", slot.alias("slot")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(self.path)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add ``rows`` as batch ``batch_id``; the current rows of all buckets it touched.

        ``rows`` are computed once, however much work they take.  They are kept aside only where
        there are earlier rows to look up, so that a first batch, often all of the past, goes straight to its files.
        """
        spark = rows.sparkSession
        new = rows.select(self.columns).withColumn("bucket", self.bucket)
        if not self._exists(spark):
            self._write(self._merged(new.repartition("bucket")), F.lit(0), batch_id)
            return self._stored(spark).select(self.columns)
        new.persist(StorageLevel.DISK_ONLY)
        try:
            touched = [r.bucket for r in new.select("bucket").distinct().collect()]
            before = self._stored(spark).where(F.col("bucket").isin(touched) & (F.col("version") < batch_id))
            newest = F.broadcast(self._newest(before))
            old = before.join(newest, ["bucket", "version", "slot"])
            together = self._merged(old.select(*self.columns, "bucket").unionByName(new).repartition("bucket"))
            slots = newest.select("bucket", (1 - F.col("slot")).alias("slot"))
            self._write(together.join(F.broadcast(slots), "bucket", "left"), F.coalesce("slot", F.lit(0)), batch_id)
        finally:
            new.unpersist()
        return self._stored(spark).where(F.col("bucket").isin(touched) & (F.col("version") == batch_id)).select(self.columns)


class KeyedSums(BucketedRows):
    """One stored row per key, in buckets by the first key.

    ``keys`` and ``sums`` map column names to types; ``sums`` are added up where keys are equal.
    """

    def __init__(self, path: str, keys: dict[str, str], sums: dict[str, str], buckets: int = 32):
        super().__init__(path, {**keys, **sums}, F.pmod(F.xxhash64(next(iter(keys))), F.lit(buckets)))
        self.keys, self.sums = keys, sums

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys, "bucket").agg(*(F.sum(c).cast(t).alias(c) for c, t in self.sums.items()))
