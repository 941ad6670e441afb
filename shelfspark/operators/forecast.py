"""Demand forecast: daily units, the shared sales calendar, moving-average and
linear-trend models per product, and the reorder recommendation.

The gap-filled series of a product is its daily units over the calendar shared by
all products, from the first to the last sale day of the history, with zeros on
days without sales.  Zero days add nothing to a sum, so both models are computed
from the sparse per-day sums: with ``x`` = days since the calendar start, ``n`` the
calendar length, ``Sy = sum(y)`` and ``Sxy = sum(x*y)``, the least-squares line
evaluated at ``x = n - 1 + h`` is::

    (Sy*(n^2-1) + 3*(2*Sxy - (n-1)*Sy)*(n-1+2h)) / (n*(n^2-1))

which is integer arithmetic until the last division, so the result is exact and
does not depend on partitioning.  The moving average is the sum over the last
``min(window, n)`` calendar days divided by that count.  The dense product x day
table is only built for the queries that return it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numeric import round_half_even
from shelfspark.functions.temporal import as_date, as_datetime
from shelfspark.operators.lines import (attach_products, items_with_orders, lookback_filter, sale_date)
from shelfspark.sources.store import Store


def daily_units_by_id(store: Store, as_of, days: int | None = 90, orders: DataFrame | None = None) -> DataFrame:
    """product_id, sale_date, units_sold over the lookback; products absent from the catalog dropped.

    Lines are summed per product and day before the catalog is consulted, so the
    semi join sees one row per product-day.
    """
    o = orders if orders is not None else lookback_filter(store.orders, as_of, days)
    per_day = (items_with_orders(store, o).groupBy("product_id", sale_date().alias("sale_date"))
               .agg(F.sum("quantity").cast("long").alias("units_sold")))
    return per_day.join(store.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def daily_units(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Units per product and sale day with at least one line in the lookback."""
    return attach_products(daily_units_by_id(store, as_of, days), store).select(
        "sale_date", "product_id", "product_name", "sku", "units_sold")


def sold_products(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Distinct products with a line in the lookback, with catalog name and sku."""
    ids = daily_units_by_id(store, as_of, days).select("product_id").distinct()
    return attach_products(ids, store).select("product_id", "product_name", "sku")


def calendar_bounds(daily: DataFrame) -> tuple[Column, Column]:
    """First and last sale_date of ``daily`` as scalar subqueries (one value each)."""
    return (daily.select(F.min("sale_date")).scalar(), daily.select(F.max("sale_date")).scalar())


def sales_calendar(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Every date from the first to the last sale in the lookback; empty history gives no rows."""
    daily = daily_units_by_id(store, as_of, days)
    bounds = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))


def product_calendar(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Every sold product paired with every date of the shared calendar.

    The calendar bounds are scalar subqueries, so each product row expands its own
    dates locally: no join and no shuffle beyond the one that finds the products.
    """
    daily = daily_units_by_id(store, as_of, days)
    lo, hi = calendar_bounds(daily)
    products = attach_products(daily.select("product_id").distinct(), store)
    return products.select("product_id", "product_name", "sku",
                           F.explode(F.sequence(lo, hi)).alias("sale_date"))


def daily_demand(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Gap-filled daily units per sold product over the shared calendar (0 on days without sales)."""
    daily = daily_units_by_id(store, as_of, days)
    lo, hi = calendar_bounds(daily)
    products = attach_products(daily.select("product_id").distinct(), store)
    dense = products.select("product_id", "product_name", "sku", F.explode(F.sequence(lo, hi)).alias("sale_date"))
    filled = dense.join(daily, ["product_id", "sale_date"], "left")
    return filled.select("sale_date", F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                         "product_id", "product_name", "sku")


def ordered_series(store: Store, as_of, days: int | None = 90) -> DataFrame:
    """Daily demand numbered by date from 0 within each product, with the series length.

    On the dense calendar the position is the day offset from the calendar start,
    so no window (and no per-product sort) is needed.
    """
    daily = daily_units_by_id(store, as_of, days)
    lo, hi = calendar_bounds(daily)
    demand = daily_demand(store, as_of, days)
    return demand.select("product_id", "sale_date", "units_sold",
                         F.datediff("sale_date", lo).cast("int").alias("position"),
                         (F.datediff(hi, lo) + 1).cast("long").alias("n_days"))


def series_moments(daily: DataFrame, lo: Column, hi: Column, window: int,
                   key: str = "product_id", value: str = "units_sold", time: str = "sale_date") -> DataFrame:
    """Per key: n (calendar length), Sy, Sxy and the sum over the last ``window`` days.

    ``daily`` is sparse (days with values only); ``lo``/``hi`` bound the calendar.
    """
    n = (F.datediff(hi, lo) + 1).cast("long")
    x = F.datediff(F.col(time), lo).cast("long")
    y = F.col(value).cast("long")
    sums = daily.groupBy(key).agg(
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(F.when(x >= n - window, y).otherwise(F.lit(0))).alias("tail"))
    return sums.select(key, n.alias("n"), "sy", "sxy", "tail")


def sma_value(window: int) -> Column:
    """Mean of the last ``min(window, n)`` calendar days (unrounded), from :func:`series_moments`."""
    return F.col("tail").cast("double") / F.least(F.col("n"), F.lit(window)).cast("double")


def _trend_fit(step: Column | int) -> Column:
    """The unrounded least-squares line at ``x = n - 1 + step`` (needs n >= 2)."""
    h = (F.lit(step) if isinstance(step, int) else step).cast("long")
    n, sy, sxy = F.col("n"), F.col("sy"), F.col("sxy")
    # Exact in 64-bit integers (ANSI mode raises rather than wraps on overflow).
    numerator = sy * (n * n - 1) + 3 * (2 * sxy - (n - 1) * sy) * (n - 1 + 2 * h)
    denominator = n * (n * n - 1)
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def with_trend(df: DataFrame, step: Column | int, name: str) -> DataFrame:
    """Add column ``name``: the trend at ``step``, rounded half-even to 2 places and clipped at 0.

    A one-day series repeats its single value, rounded and not clipped.  Each stage
    is its own projection, so the generated code refers to the previous result
    instead of repeating the whole arithmetic inside every branch.
    """
    fit, rounded = f"_{name}_fit", f"_{name}_rounded"
    single = round_half_even(F.col("sy").cast("double"), 2)
    return (df.withColumn(fit, _trend_fit(step))
            .withColumn(rounded, round_half_even(F.col(fit), 2))
            .withColumn(name, F.when(F.col("n") == 1, single)
                        .when(F.col(rounded) <= 0.0, F.lit(0.0)).otherwise(F.col(rounded)))
            .drop(fit, rounded))


def _moments_for(store: Store, as_of, days, window: int, orders: DataFrame | None = None) -> DataFrame:
    daily = daily_units_by_id(store, as_of, days, orders)
    lo, hi = calendar_bounds(daily)
    return series_moments(daily, lo, hi, window)


def sma_forecast(store: Store, as_of, days: int | None = 90, window: int = 7) -> DataFrame:
    """product_id, n_days, sma (mean of the last ``window`` days of the gap-filled series)."""
    m = _moments_for(store, as_of, days, window)
    return m.select("product_id", F.col("n").alias("n_days"), sma_value(window).alias("sma"))


def trend_forecast(store: Store, as_of, days: int | None = 90, horizon: int = 7) -> DataFrame:
    """product_id, step, lr_forecast_units for steps 1..horizon."""
    _check_horizon(horizon)
    m = _moments_for(store, as_of, days, 7)
    steps = m.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return with_trend(steps, F.col("step"), "lr_forecast_units").select(
        "product_id", F.col("step").cast("int").alias("step"), "lr_forecast_units")


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError("horizon must be at least 1")


def forecast_from_moments(moments: DataFrame, store: Store, as_of, horizon: int, window: int) -> DataFrame:
    """One row per product and step: both models and the recommendation."""
    _check_horizon(horizon)
    base = as_date(as_datetime(as_of))
    steps = moments.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                           sma_value(window).alias("sma"))
    steps = with_trend(steps, F.col("step"), "lr_forecast_units")
    rows = steps.select(
        "product_id",
        F.date_add(F.lit(base.isoformat()).cast("date"), F.col("step")).alias("forecast_date"),
        round_half_even(F.col("sma"), 2).alias("sma_forecast_units"),
        "lr_forecast_units",
        F.greatest(F.col("sma"), F.col("lr_forecast_units")).alias("recommended_reorder"))
    return attach_products(rows, store).select(
        "product_id", "product_name", "sku", "forecast_date", "sma_forecast_units", "lr_forecast_units",
        "recommended_reorder")


def demand_forecast(store: Store, as_of, days: int | None = 90, horizon: int = 7, window: int = 7) -> DataFrame:
    """Moving-average and trend forecasts per product for ``horizon`` future days from ``as_of``.

    Forecast dates start the day after ``as_of``; the trend continues from the last
    calendar day, however old.  The recommendation is the larger of the unrounded
    average and the rounded trend.  Current stock is not consulted.
    """
    return forecast_from_moments(_moments_for(store, as_of, days, window), store, as_of, horizon, window)


def forecast_pivot(store: Store, as_of, days: int | None = 90, horizon: int = 7, window: int = 7) -> DataFrame:
    """One row per forecast product with day_1 .. day_<horizon> recommended reorder units.

    Each product carries its own model terms, so the matrix is one projection of the
    per-product moments: no second aggregation and no pivot shuffle.
    """
    _check_horizon(horizon)
    return pivot_from_moments(_moments_for(store, as_of, days, window), store, horizon, window)


def pivot_from_moments(moments: DataFrame, store: Store, horizon: int, window: int) -> DataFrame:
    """day_1 .. day_<horizon> recommendations per product from its model terms."""
    m = moments.withColumn("sma", sma_value(window))
    for h in range(1, horizon + 1):
        m = with_trend(m, h, f"_lr{h}")
    cols = [F.greatest(F.col("sma"), F.col(f"_lr{h}")).alias(f"day_{h}") for h in range(1, horizon + 1)]
    return attach_products(m.select("product_id", *cols), store).select(
        "product_id", "product_name", "sku", *[f"day_{h}" for h in range(1, horizon + 1)])


def pivot_with_dates(pivot: DataFrame, as_of, horizon: int = 7) -> DataFrame:
    """Rename day_1 .. day_h to their forecast dates (yyyy-MM-dd) for the written table."""
    base = as_date(as_datetime(as_of))
    return pivot.select("product_id", "product_name", "sku", *[
        F.col(f"day_{h}").alias((base + dt.timedelta(days=h)).isoformat()) for h in range(1, horizon + 1)])


def purchase_plan(store: Store, as_of, days: int | None = 90, horizon: int = 7, window: int = 7) -> DataFrame:
    """Units to order per product so that its stock covers the recommended units of the horizon.

    Stock below zero is owed and adds to the order.  Products that need nothing give no row;
    products whose stock is unknown give one without ``order_units``.
    """
    forecast = forecast_pivot(store, as_of, days, horizon, window)
    units = sum((F.col(f"day_{h}") for h in range(2, horizon + 1)), F.col("day_1"))
    needed = forecast.select(F.col("product_id").alias("id"), units.alias("units"))
    # An excess this small over a whole number comes from rounding and needs no further unit.
    order = F.ceil(F.col("forecast_units") - F.col("stock_quantity") - F.lit(1e-6))
    plan = store.products.join(needed, "id", "left").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku", "stock_quantity",
        F.coalesce("units", F.lit(0.0)).alias("forecast_units")).withColumn("order_units", order.cast("long"))
    return plan.where(F.col("order_units").isNull() | (F.col("order_units") > 0))
