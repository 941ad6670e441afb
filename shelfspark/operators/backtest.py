"""Forecast backtest: replay the demand forecast at many past origins and score it.

For origin ``d`` the forecast sees only lines with ``d - lookback <= order_date <
d`` (midnight bounds), so no later sale leaks in, and it is scored against the
units actually sold on ``d + 1 .. d + horizon``.

All origins run in one plan.  Orders are summed to product-days once.  Each product
then gets one row per day of the range, with running sums of its units and of units
times day number.  What a history window holds is the difference of two running sums,
so a longer lookback costs nothing more and no product-day is copied to its origins.
The calendar that all products share starts and ends on days with sales; its bounds are
one row per day of the range, so they are broadcast.  The model terms per (origin,
product) are the same exact sums as the single-origin forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.numeric import round_half_even
from shelfspark.functions.temporal import as_date, ntz
from shelfspark.operators.forecast import sma_value, with_trend
from shelfspark.operators.lines import items_with_orders, sale_date
from shelfspark.sources.store import Store


def _every_day(daily: DataFrame, start: dt.date, days: int) -> DataFrame:
    """product_id, day (0 .. days - 1, counted from ``start``), y and sold (1 on days with sales, else 0)."""
    # A fixed number of partitions: the few bytes of a product here become a row per day below.
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = F.datediff("sale_date", F.lit(start)).alias("day")
    sales = daily.repartition(parts, "product_id").groupBy("product_id").agg(F.collect_list(
        F.struct(day, F.coalesce("y", F.lit(0)).cast("long").alias("y"), F.lit(1).alias("sold"))).alias("sales"))
    idle = F.transform(F.array_except(F.sequence(F.lit(0), F.lit(days - 1)), F.col("sales.day")),
                       lambda d: F.struct(d.alias("day"), F.lit(0).cast("long").alias("y"), F.lit(0).alias("sold")))
    return sales.select("product_id", F.inline(F.concat("sales", idle)))


def _calendars(daily: DataFrame, start: dt.date, days: int, lookback: int) -> DataFrame:
    """Per last day of a history window: the first (lo) and last (hi) day with sales of any product in it."""
    sold = daily.groupBy(F.datediff("sale_date", F.lit(start)).alias("at")).agg(F.count("*").alias("products"))
    ends = F.explode(F.sequence("at", F.least(F.col("at") + lookback - 1, F.lit(days - 1)))).alias("day")
    return sold.select("at", ends).groupBy("day").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))


def forecast_backtest(store: Store, first, last, lookback: int = 90, horizon: int = 7,
                      window: int = 7) -> DataFrame:
    """origin_date, product_id, sma_mae, lr_mae, actual_units for every origin in [first, last]."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    start = as_date(first) - dt.timedelta(days=lookback)
    end = as_date(last) + dt.timedelta(days=horizon + 1)
    days = max((end - start).days, 1)
    orders = store.orders.where((F.col("order_date") >= ntz(dt.datetime.combine(start, dt.time())))
                                & (F.col("order_date") < ntz(dt.datetime.combine(end, dt.time()))))
    daily = (items_with_orders(store, orders).groupBy("product_id", sale_date().alias("sale_date"))
             .agg(F.sum(F.col("quantity").cast("long")).alias("y"))
             .join(store.products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))

    # A row stands for the last day of a history window; its origin is the day after.
    rows = _every_day(daily, start, days).join(F.broadcast(_calendars(daily, start, days, lookback)), "day", "left")
    by_day = Window.partitionBy("product_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select("*", F.sum("y").over(so_far).alias("units"), F.sum(F.col("day") * F.col("y")).over(so_far).alias("dated"),
                       F.sum("sold").over(so_far).alias("sales"))

    def before(name: str, n: int):
        return F.lag(name, n, 0).over(by_day)

    ahead = F.array(*[F.coalesce(F.lead("y", h + 1).over(by_day), F.lit(0)) for h in range(1, horizon + 1)])
    held = sums.select("product_id", "day", "lo", "hi", "units", before("units", lookback).alias("outside"),
                       (F.col("dated") - before("dated", lookback)).alias("dated"),
                       (F.col("sales") - before("sales", lookback)).alias("sales"),
                       before("units", window).alias("earlier"), ahead.alias("ahead"))
    # The moving average ends on the calendar's last day, which may lie before the window's.
    held = held.withColumn("earlier", F.last(F.when(F.col("hi") == F.col("day"), F.col("earlier")), True).over(so_far))
    held = held.where((F.col("sales") > 0) & F.col("day").between(lookback - 1, days - horizon - 2))

    sy = F.col("units") - F.col("outside")
    whole = F.col("hi") - window < F.col("day") - lookback
    scored = held.select(
        F.date_add(F.lit(start), F.col("day") + 1).alias("origin_date"), "product_id",
        (F.col("hi") - F.col("lo") + 1).cast("long").alias("n"), sy.alias("sy"),
        (F.col("dated") - F.col("lo") * sy).alias("sxy"),
        (F.col("units") - F.when(whole, F.col("outside")).otherwise(F.col("earlier"))).alias("tail"),
        "ahead")
    # One row per step keeps the generated code short; the steps of an origin stay in its product's partition.
    steps = scored.select("*", round_half_even(sma_value(window), 2).alias("sma"), F.posexplode("ahead").alias("at", "actual"))
    steps = with_trend(steps, F.col("at") + 1, "lr")
    return steps.groupBy("origin_date", "product_id").agg(
        F.avg(F.abs(F.col("sma") - F.col("actual"))).alias("sma_mae"),
        F.avg(F.abs(F.col("lr") - F.col("actual"))).alias("lr_mae"), F.sum("actual").alias("actual_units"))
