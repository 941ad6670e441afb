"""Small hand-built store tables for operator tests.  All names, prices and feed
bodies here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelfspark.schemas import FEED_RESPONSES, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS
from shelfspark.sources.store import Store


def store_from_lines(spark, lines, products=None):
    """``lines``: (order_id, order_date, product_id, quantity, unit_price); one order header per order id."""
    orders = {}
    for oid, when, *_ in lines:
        orders.setdefault(oid, when)
    pids = sorted({p for _, _, p, _, _ in lines})
    prods = products or [(p, f"Product {p}", f"SKU-{p}", 5, 1.0, None) for p in pids]
    return Store(
        products=spark.createDataFrame(prods, PRODUCTS),
        orders=spark.createDataFrame([(oid, when, 0.0, "Pending", "Test Customer") for oid, when in orders.items()],
                                     SHOP_ORDERS),
        items=spark.createDataFrame([(i + 1, oid, pid, q, float(p)) for i, (oid, _, pid, q, p) in enumerate(lines)],
                                    ORDER_ITEMS))


def daily_series(product_id, values, start=dt.date(2024, 1, 1), price=1.0, first_order=1):
    """One line a day for ``product_id`` with the given quantities."""
    return [(first_order + i, dt.datetime.combine(start + dt.timedelta(days=i), dt.time(12)), product_id, int(v), price)
            for i, v in enumerate(values)]


def feed_from_bodies(spark, bodies, status=200, start=dt.datetime(2025, 1, 1, 10, 0, 5)):
    rows = [(i + 1, start + dt.timedelta(minutes=30 * i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_RESPONSES)
