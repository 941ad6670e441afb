"""Feed parsing, low-stock checks, messages and the current-stock table.
All feed bodies below are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfspark.plans import jobs
from shelfspark.streaming import low_stock as low_stock_stream
from shelfspark.streaming.stock_table import CurrentStockTable
from tests.builders import feed_from_bodies

MAIN = json.dumps([{"id": i, "name": f"Item {i}", "sku": f"SK-{i}", "stockQuantity": q}
                   for i, q in ((21, 7), (34, 10), (40, -2), (52, 640), (67, 1), (88, 11), (95, 28))])
AS_OF = dt.datetime(2025, 2, 1)


def test_polls_of_one_day_keep_their_alerts(spark):
    responses = feed_from_bodies(spark, [MAIN, '[{"id": 3, "stockQuantity": 4}, {"id": 5}]'])
    out = tempfile.mkdtemp(prefix="polls-", dir="/tmp")
    first, second = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 30)
    early = jobs.low_stock_job(responses, out, AS_OF, first, second).tables
    late = jobs.low_stock_job(responses, out, AS_OF, second, second + dt.timedelta(minutes=30)).tables
    assert (early["alerts"].count(), late["alerts"].count(), late["rejects"].count()) == (3, 1, 1)


def test_stream_reads_a_table_stored_as_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    feed_from_bodies(spark, [MAIN, MAIN]).repartition(2).write.parquet(f"{folder}/feed_responses.parquet")
    out = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    assert low_stock_stream.run_low_stock_stream(spark, folder, out).count() == 6


def test_stream_restart_loses_and_repeats_nothing(spark):
    src = tempfile.mkdtemp(prefix="feed-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="feed-out-", dir="/tmp")
    bodies = [MAIN, json.dumps({"data": [{"id": 8, "stock_quantity": 1}, {"id": 9}]}), MAIN]
    # Later files hold responses fetched earlier: late arrivals are processed like any other.
    frames = [feed_from_bodies(spark, [b], start=dt.datetime(2025, 1, 1) - dt.timedelta(hours=i))
              .withColumn("response_id", F.lit(i + 1).cast("long")) for i, b in enumerate(bodies)]
    frames[0].coalesce(1).write.mode("append").parquet(src)
    frames[1].coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = low_stock_stream.read_stream(spark, src, frames[0].schema)
        q = low_stock_stream.start_low_stock_stream(stream, out, f"{out}/_checkpoint", 10, {"availableNow": True})
        q.awaitTermination()

    run()
    assert low_stock_stream.read_alerts(spark, out).count() == 4
    run()
    assert low_stock_stream.read_alerts(spark, out).count() == 4
    frames[2].coalesce(1).write.mode("append").parquet(src)
    run()
    assert low_stock_stream.read_alerts(spark, out).count() == 7
    assert low_stock_stream.read_rejects(spark, out).count() == 1
