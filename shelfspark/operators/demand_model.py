"""Demand forecast by a model trained on the store's own past.

Sales of most products are small and sparse, so the model works on ``ln(1 + units)`` of a day:
a forecast that is off by one unit matters for a slow product and not for a fast one.  A product is
described by the means of that value over the last days, weeks and months before a date, and by how
busy the weekday to be forecast is over the whole store.

The weights of these features come from one least-squares fit over all products.  The same features
are computed as of several earlier dates, for which the following days are known by now; Spark adds
up the products of features and targets, and the small system of equations they form is solved once.
Nothing ordered at or after ``as_of`` is read, neither for the fit nor for the forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.temporal import as_date, as_datetime, date_lit, ntz
from shelfspark.operators.lines import items_with_orders, sale_date, with_known_product
from shelfspark.sources.store import Store

#: Days before a date over which a product's demand is averaged.
SPANS = (7, 28, 90)
#: Earlier dates the model learns from, a week apart.
PAST_ORIGINS = 6
#: Keeps the equations solvable where features are alike; far below the weight of any real table.
_RIDGE = 1e-6

FEATURES = ("1", *(f"mean_{span}" for span in SPANS), "busy")


def _log_units(units: Column) -> Column:
    return F.log1p(F.greatest(units, F.lit(0)).cast("double"))


def _daily(store: Store, as_of: dt.datetime, horizon: int) -> DataFrame:
    """product_id, sale_date and ln(1 + units) of every product-day with lines that any origin looks at."""
    first = as_of - dt.timedelta(days=max(SPANS) + 7 * PAST_ORIGINS + horizon)
    orders = store.orders.where((F.col("order_date") >= ntz(first)) & (F.col("order_date") < ntz(as_of)))
    daily = items_with_orders(store, orders).groupBy("product_id", sale_date()).agg(F.sum("quantity").alias("units"))
    return with_known_product(daily, store).select("product_id", "sale_date", _log_units(F.col("units")).alias("y"))


def _busy_weekdays(daily: DataFrame) -> DataFrame:
    """Share of all demand that falls on each weekday, times seven: 1 on an average one."""
    per_weekday = daily.groupBy(F.dayofweek("sale_date").alias("weekday")).agg(F.sum("y").alias("on_weekday"))
    total = daily.select(F.sum("y")).scalar()
    return per_weekday.select("weekday", F.coalesce(7 * F.try_divide("on_weekday", total), F.lit(1.0)).alias("level"))


def _described(daily: DataFrame, origins: list[dt.date], horizon: int) -> DataFrame:
    """One row per origin, product sold in the SPANS before it, and step: the features, and the target ``y``.

    An origin is the first day that is not known yet; step ``h`` is the day ``h`` days later.
    """
    dates = F.array(*(date_lit(o) for o in origins))
    away = F.datediff("sale_date", "origin")
    seen = daily.withColumn("origin", F.explode(dates)).where((away >= -max(SPANS)) & (away <= horizon))
    per_product = seen.groupBy("origin", "product_id").agg(
        F.count_if(away < 0).alias("days"),
        *(F.coalesce(F.sum(F.when((away < 0) & (away >= -span), F.col("y"))) / span, F.lit(0.0)).alias(f"mean_{span}")
          for span in SPANS),
        *(F.coalesce(F.sum(F.when(away == h, F.col("y"))), F.lit(0.0)).alias(f"y_{h}") for h in range(1, horizon + 1)))
    steps = F.explode(F.array(*(F.struct(F.lit(h).alias("step"), F.col(f"y_{h}").alias("y")) for h in range(1, horizon + 1))))
    rows = per_product.where("days > 0").select("origin", "product_id", *(f"mean_{span}" for span in SPANS), steps.alias("s"))
    rows = rows.select("*", "s.step", "s.y", F.dayofweek(F.date_add("origin", F.col("s.step"))).alias("weekday"))
    weekdays = _busy_weekdays(daily)
    busy = (F.coalesce("level", F.lit(1.0)) - 1) * F.col(f"mean_{SPANS[1]}")
    return rows.join(weekdays, "weekday", "left").select(
        "origin", "product_id", "step", "y", F.lit(1.0).alias("1"), *(f"mean_{span}" for span in SPANS), busy.alias("busy"))


def fit(rows: DataFrame) -> list[float]:
    """The weights of FEATURES that fit ``y`` best over all rows; all 0 for an empty table."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    sums = rows.agg(*(F.sum(F.col(f"`{FEATURES[i]}`") * F.col(f"`{FEATURES[j]}`")) for i, j in pairs),
                    *(F.sum(F.col(f"`{name}`") * F.col("y")) for name in FEATURES)).first()
    if sums[0] is None:
        return [0.0] * len(FEATURES)
    left = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), value in zip(pairs, sums):
        left[i, j] = left[j, i] = value
    return np.linalg.solve(left + _RIDGE * np.eye(len(FEATURES)), np.array(sums[len(pairs):], float)).tolist()


def demand_model(store: Store, as_of, horizon: int = 7) -> DataFrame:
    """product_id, forecast_date, forecast_units for each product sold in the 90 days before ``as_of`` (a midnight).

    Forecasts are for the ``horizon`` days after the day of ``as_of``, and are never negative.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    moment = as_datetime(as_of)
    today = as_date(moment)
    daily = _daily(store, moment, horizon).checkpoint()
    past = [today - dt.timedelta(days=horizon + 1 + 7 * k) for k in range(PAST_ORIGINS)]
    weights = fit(_described(daily, past, horizon))
    value = sum((F.lit(w) * F.col(f"`{name}`") for w, name in zip(weights, FEATURES)), F.lit(0.0))
    return _described(daily, [today], horizon).select(
        "product_id", F.date_add("origin", F.col("step")).alias("forecast_date"),
        F.expm1(F.greatest(value, F.lit(0.0))).alias("forecast_units"))
