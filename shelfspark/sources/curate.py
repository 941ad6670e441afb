"""Load the store's tables with their fixed schemas, validate them and write curated copies.

A row is quarantined when a column the shop database declares NOT NULL is null, or
when its id occurs more than once (every row with that id goes, since none can be
trusted to be the right one).  Everything else is written unchanged, including order
lines whose order or product is absent and products without stock.  Repeated ids
are found with a map-side combined count per id joined back, so a repeated hot key
is reduced in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schemas import REQUIRED_COLUMNS
from shelfspark.sources.store import read_table

STORE_TABLES = ("products", "shop_orders", "order_items")


def validate(df: DataFrame, required: tuple[str, ...], key: str = "id") -> DataFrame:
    """``df`` with a ``reject_reason`` column: null when the row is valid."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
    flagged = df.join(repeated, key, "left")
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    null_cols = F.concat_ws(",", *missing)
    reason = (F.when(null_cols != "", F.concat(F.lit("null required column: "), null_cols))
              .when(F.col("_repeated"), F.lit(f"repeated {key}")))
    return flagged.select(*df.columns, reason.alias("reject_reason"))


def store_tables_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out>/curated/<table>`` and ``<out>/quarantine/<table>``; return per-table counts.

    Both outputs are replaced on a rerun.  Counts come from the written tables.
    """
    out = out_dir.rstrip("/")
    rows = []
    for name in STORE_TABLES:
        source = read_table(spark, data_dir, name)
        checked = validate(source, REQUIRED_COLUMNS[name]).persist()
        checked.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(
            f"{out}/curated/{name}")
        checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        checked.unpersist()
        read = source.select(F.count("*")).scalar()
        written = spark.read.parquet(f"{out}/curated/{name}").select(F.count("*")).scalar()
        rejected = spark.read.parquet(f"{out}/quarantine/{name}").select(F.count("*")).scalar()
        rows.append(spark.range(1).select(F.lit(name).alias("table_name"), read.alias("rows_read"),
                                          written.alias("rows_written"), rejected.alias("rows_rejected")))
    return reduce(DataFrame.unionByName, rows).select(
        "table_name", *[F.col(c).cast("long").alias(c) for c in ("rows_read", "rows_written", "rows_rejected")])
