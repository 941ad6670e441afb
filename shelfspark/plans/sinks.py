"""Writers for report folders and the anomaly CSV.

A report is a folder ``<out>/<report>_<yyyyMMdd>/`` with one Parquet table per
named result.  Each table is written with ``mode("overwrite")``, so a rerun for
the same date replaces it.  Tables are read back after writing, which both checks
the round trip and cuts the lineage of anything built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.temporal import as_date, date_lit
from shelfspark.schemas import ANOMALY_COLUMNS


def report_folder(out_dir: str, report: str, day) -> str:
    return f"{out_dir.rstrip('/')}/{report}_{as_date(day).strftime('%Y%m%d')}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(out_dir: str, report: str, day, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    folder = report_folder(out_dir, report, day)
    return {name: write_table(df, f"{folder}/{name}") for name, df in tables.items()}


def clear_table(spark: SparkSession, path: str) -> None:
    """Where an earlier run left a table at ``path``, overwrite it with one that has no rows and no files."""
    fs, folder, _ = _fs(spark, path)
    if fs.exists(folder):
        nothing = spark.createDataFrame([], "value int, part int")
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(path)


def day_folder(out_dir: str, day) -> str:
    """Folder of the backfilled daily report of ``day``."""
    return f"{out_dir.rstrip('/')}/sales_report_daily/report_date={as_date(day).isoformat()}"


def write_days(df: DataFrame, out_dir: str, table: str, first, last, empty_days) -> DataFrame:
    """Write ``df`` as ``table`` into the report folder of each ``report_date``, and return the range read back.

    Days of ``df`` replace what is there, and so do ``empty_days``, which have no rows.
    """
    spark, base = df.sparkSession, f"{out_dir.rstrip('/')}/sales_report_daily"
    (df.withColumn("table", F.lit(table)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date", "table").parquet(base))
    for day in empty_days:
        clear_table(spark, f"{day_folder(out_dir, day)}/table={table}")
    stored = spark.read.schema(df.withColumn("table", F.lit(table)).schema).option("basePath", base).parquet(base)
    return stored.where((F.col("table") == table) & F.col("report_date").between(date_lit(first), date_lit(last))).select(df.columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def write_single_csv(df: DataFrame, folder: str, filename: str) -> str:
    """Write ``df`` as one CSV file ``folder/filename`` with a header; returns its path.

    The rows are gathered into one task because the result is one file; they never
    pass through the driver.  Spark (re)writes ``folder`` in this call, and its one
    part file is then renamed to ``filename`` inside it.
    """
    spark = df.sparkSession
    writer = df.coalesce(1).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(folder)
    fs, folder_path, jvm = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(folder_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{filename}")
    fs.rename(parts[0], target)
    return target.toString()


def read_anomaly_csv(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(ANOMALY_COLUMNS)
    # A quoted empty field is an empty text; an unquoted one is null, read by way of a mark no text holds.
    for k, v in (CSV_OPTIONS | {"nullValue": "\x00", "emptyValue": "", "multiLine": "true"}).items():
        reader = reader.option(k, v)
    return reader.csv(path)
