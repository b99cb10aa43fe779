"""Approximate dashboard metrics: sketch-based distinct counts with exact revenue.

Distinct orders and customers come from HyperLogLog sketches
(``hll_sketch_agg``, Apache DataSketches) merged across tasks, so after the one
shuffle that de-duplicates lines no order- or customer-level rows are
shuffled.  With ``2**16`` buckets the relative standard error is about 0.4%,
so a count stays within 2% of the exact one with a wide margin.  The sketches
are small binary buffers that also merge across stored partial results
(``hll_union_agg``).  Revenue sums stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start

LG_BUCKETS = 16


def approx_distinct(col: str, lg_buckets: int = LG_BUCKETS) -> Column:
    """Estimated number of distinct non-null values of ``col``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_buckets)).cast("double")


def approx_headline_kpis(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """One row: exact revenue, approximate distinct orders and buyers, and order value."""
    totals = lines.agg(
        F.sum("net_amount").cast("decimal(28,2)").alias("total_revenue"),
        approx_distinct("order_id", lg_buckets).alias("approx_orders"),
        approx_distinct("customer_id", lg_buckets).alias("approx_customers"),
    )
    return totals.withColumn(
        "approx_order_value",
        F.when(F.col("approx_orders") > 0, F.col("total_revenue").cast("double") / F.col("approx_orders")),
    )


def approx_monthly_unique_customers(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Per order month: exact revenue, approximate distinct buyers and orders."""
    return (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("net_amount").cast("decimal(28,2)").alias("revenue"),
            approx_distinct("customer_id", lg_buckets).alias("approx_customers"),
            approx_distinct("order_id", lg_buckets).alias("approx_orders"),
        )
        .orderBy("month")
    )


def approx_top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, revenue as a double.

    One aggregation pass with map-side combining: each task sends one partial
    sum per product, then a per-task top-``n`` feeds the final merge.
    """
    per_product = lines.groupBy("product_name").agg(F.sum("net_amount").alias("exact"))
    order = [F.col("exact").desc(), F.col("product_name")]
    top = per_product.orderBy(*order).limit(n)
    return top.select("product_name", F.col("exact").cast("double").alias("revenue"))
