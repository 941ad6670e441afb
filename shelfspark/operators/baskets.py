"""Products bought in the same order, for bundles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.lines import with_known_product
from shelfspark.sources.store import Store

#: Order lines whose pairs one task forms.
LINES_PER_TASK = 1 << 19


def purchases(store: Store) -> DataFrame:
    """Distinct order_id and product_id of the lines that sold something (returns and empty lines are none).

    Orders are dealt over as many tasks as their lines need, so a task's memory does not grow with the history.
    """
    tasks = store.items.count() // LINES_PER_TASK + 1
    sold = with_known_product(store.items.where(F.col("quantity") > 0).select("order_id", "product_id"), store, whole_history=True)
    orders = store.orders.select(F.col("id").alias("order_id"))
    return sold.repartition(tasks, "order_id").join(orders, "order_id", "left_semi").distinct()


def bought_together(store: Store) -> DataFrame:
    """Every pair of products that shares an order, with its lift over chance.

    Pairs are formed within an order, so their number follows the size of the baskets,
    not how often a product sells; they are counted in every task before they are
    shuffled, which reduces the pairs of the best seller early.
    """
    bought = purchases(store)
    a = bought.withColumnRenamed("product_id", "product_a")
    b = bought.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    per_product = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    of_a = per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    of_b = per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    n = bought.select(F.count_distinct("order_id")).scalar()
    lift = (F.col("orders_together").cast("double") * n
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
