"""Read the store's tables with their fixed schemas.

Tables are Parquet (one file or folder per table) or any Spark source a caller
reads itself; the readers only name the schema, so Catalyst prunes unread columns
and pushes date and id filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfspark.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One store table read with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, *, partition_column: str = "id",
                    lower_bound: int = 0, upper_bound: int = 1, num_partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """One store table read straight from the shop database over JDBC.

    The read is split into ``num_partitions`` range queries on ``partition_column``
    so every executor pulls its own slice; the result is cast to the fixed schema.
    """
    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    schema = SOURCE_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Store:
    """The store's catalog, order headers and order lines."""

    products: DataFrame
    orders: DataFrame
    items: DataFrame


def load_store(spark: SparkSession, data_dir: str) -> Store:
    return Store(products=read_table(spark, data_dir, "products"),
                 orders=read_table(spark, data_dir, "shop_orders"),
                 items=read_table(spark, data_dir, "order_items"))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock-API responses: response_id, fetched_at, status_code, body."""
    return read_table(spark, data_dir, "feed_responses")
