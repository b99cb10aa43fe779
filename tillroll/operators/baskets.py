"""Which products are bought together, counted over the orders that hold both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products beyond which the pairs of one order are made by several tasks.
LARGE_ORDER = 100


def product_pairs(current: DataFrame, large_order: int = LARGE_ORDER) -> DataFrame:
    """``product_a, product_b, orders, lift`` for every two products that share an order.

    ``product_a`` is the earlier in code-point order.  ``lift`` says how many times
    more orders hold both than if products were bought independently.

    Pairs are made inside each order, whose lines already lie together, and counted
    before any shuffle.  A large order is first dealt out by the earlier product of
    its pairs, so no task makes all of them.
    """
    baskets = current.groupBy("order_id").agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    n = baskets.agg(F.count(F.lit(1))).scalar()
    product_orders = current.select("order_id", "product_name").distinct().groupBy("product_name").agg(F.count(F.lit(1)).alias("orders"))

    size = F.size("products")
    first = F.explode(F.sequence(F.lit(1), size - 1)).alias("place")
    usual = baskets.where((size > 1) & (size <= large_order)).select("order_id", "products", first)
    large = baskets.where(size > large_order).select("order_id", "products", first).repartition("order_id", "place")
    pairs = usual.unionByName(large).select(
        F.element_at("products", F.col("place")).alias("product_a"),
        F.explode(F.slice("products", F.col("place") + 1, size)).alias("product_b"),
    )
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda name: product_orders.select(F.col("product_name").alias(f"product_{name}"), F.col("orders").cast("double").alias(f"orders_{name}"))
    return together.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "orders", (F.col("orders") * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift")
    )
