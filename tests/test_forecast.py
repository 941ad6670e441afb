import datetime as dt

import numpy as np
import pytest

from shelfspark.operators import backtest, forecast
from shelfspark.sources.store import Store, load_store
from tests.builders import daily_series, store_from_lines

AS_OF = dt.datetime(2024, 6, 1)


def _models(spark, values, window=7, horizon=7):
    store = store_from_lines(spark, daily_series(1, values))
    sma = forecast.sma_forecast(store, AS_OF, None, window).first()
    trend = [r.lr_forecast_units for r in forecast.trend_forecast(store, AS_OF, None, horizon).orderBy("step").collect()]
    return sma, trend


@pytest.mark.parametrize("values,window,expected", [
    ([3, 9] * 8, 4, 6.0), ([640, 1] + [8] * 9, 7, 8.0), ([13, 4], 7, 8.5), ([17], 7, 17.0), ([6, 2, 31], 1, 31.0)])
def test_moving_average(spark, values, window, expected):
    assert _models(spark, values, window)[0].sma == pytest.approx(expected)


@pytest.mark.parametrize("values,horizon,expected", [
    (list(range(4, 40, 3)), 4, [40.0, 43.0, 46.0, 49.0]), ([6] * 11, 3, [6.0] * 3),
    ([81, 40, 9], 3, [0.0] * 3), ([12], 2, [12.0] * 2), ([2, 7], 3, [12.0, 17.0, 22.0]), ([-3], 2, [-3.0, -3.0])])
def test_trend(spark, values, horizon, expected):
    assert _models(spark, values, horizon=horizon)[1] == expected


def test_trend_matches_least_squares_on_random_series(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 20, size=40)
    coef = np.polyfit(np.arange(40), values, 1)
    want = [max(0.0, round(float(np.polyval(coef, 39 + h)), 2)) for h in range(1, 8)]
    got = _models(spark, values)[1]
    assert got == pytest.approx(want, abs=0.011)


def test_recommendation_uses_unrounded_average(spark):
    store = store_from_lines(spark, daily_series(1, [2, 0, 0, 0, 0, 0, 0]))
    row = forecast.demand_forecast(store, AS_OF, None).orderBy("forecast_date").first()
    assert row.sma_forecast_units == 0.29 and row.lr_forecast_units == 0.0
    assert row.recommended_reorder == pytest.approx(2 / 7)
    assert row.forecast_date == dt.date(2024, 6, 2)


def test_gap_fill_and_shared_calendar(spark):
    lines = daily_series(1, [5]) + [(9, dt.datetime(2024, 1, 5, 8), 2, 3, 1.0)]
    store = store_from_lines(spark, lines)
    dense = forecast.daily_demand(store, AS_OF, None).collect()
    assert len(dense) == 10
    per = {p: sorted((r.sale_date, r.units_sold) for r in dense if r.product_id == p) for p in (1, 2)}
    assert [u for _, u in per[1]] == [5, 0, 0, 0, 0] and [u for _, u in per[2]] == [0, 0, 0, 0, 3]


def test_forecast_rows_and_dates(spark):
    lines = []
    for p, units in ((11, 3), (12, 5)):
        lines += daily_series(p, [units] * 9, first_order=100 * p)
    rows = forecast.demand_forecast(store_from_lines(spark, lines), AS_OF, None, horizon=4).collect()
    assert sorted((r.product_id, r.forecast_date.day, round(r.recommended_reorder, 9)) for r in rows) == [
        (p, day, units) for p, units in ((11, 3), (12, 5)) for day in (2, 3, 4, 5)]


@pytest.mark.parametrize("open_days", ["true", "dayofmonth(order_date) between 6 and 27"])
def test_backtest_equals_forecast_replayed_per_origin(spark, sf0001, open_days):
    store = load_store(spark, sf0001)
    store = Store(store.products, store.orders.where(open_days), store.items)
    origins = [dt.date(2026, 11, 1), dt.date(2026, 11, 2)]
    bt = {(r.origin_date, r.product_id): r for r in backtest.forecast_backtest(store, origins[0], origins[1]).collect()}
    for d in origins:
        as_of = dt.datetime.combine(d, dt.time())
        past = Store(store.products, store.orders.where(store.orders.order_date < as_of), store.items)
        fc = forecast.demand_forecast(past, as_of, 90).collect()
        actual = {}
        for r in forecast.daily_units(store, as_of, 0).collect():
            actual[(r.product_id, r.sale_date)] = r.units_sold
        per = {}
        for r in fc:
            a = actual.get((r.product_id, r.forecast_date), 0)
            per.setdefault(r.product_id, []).append((abs(r.sma_forecast_units - a), abs(r.lr_forecast_units - a), a))
        assert {p for (o, p) in bt if o == d} == set(per)
        for p, errs in per.items():
            row = bt[(d, p)]
            assert row.sma_mae == pytest.approx(sum(e[0] for e in errs) / 7)
            assert row.lr_mae == pytest.approx(sum(e[1] for e in errs) / 7)
            assert row.actual_units == sum(e[2] for e in errs)
