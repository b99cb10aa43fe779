"""Daily totals per region and category that answer dashboard slices without the order lines.

Revenue adds up exactly.  Distinct orders and customers are kept as HyperLogLog
sketches, which merge over any days, regions and categories: someone who buys on
several days counts once.  The table grows with days and groups, not with lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.approx import LG_BUCKETS
from tillroll.operators.filters import filter_sales

MONEY = "decimal(28,2)"


def daily_totals(lines: DataFrame) -> DataFrame:
    """``order_date, region, category, revenue, orders, customers`` of normalised current lines."""
    return lines.groupBy("order_date", "region", "category").agg(
        F.sum("net_amount").cast(MONEY).alias("revenue"),
        F.hll_sketch_agg("order_id", LG_BUCKETS).alias("orders"),
        F.hll_sketch_agg("customer_id", LG_BUCKETS).alias("customers"),
    )


def _merged() -> list[Column]:
    sketches = [F.hll_union_agg(name).alias(name) for name in ("orders", "customers")]
    return [F.sum("revenue").cast(MONEY).alias("revenue"), *sketches]


def _estimates() -> list[Column]:
    return [F.hll_sketch_estimate(name).cast("double").alias(f"approx_{name}") for name in ("orders", "customers")]


def slice_totals(
    daily: DataFrame,
    by: Sequence[str] = (),
    start: str | date | None = None,
    end: str | date | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Revenue, orders and customers of a slice, per group of ``by`` (one row without), from the stored totals."""
    kept = filter_sales(daily, start, end, regions, categories)
    return kept.groupBy(*by).agg(*_merged()).select(*by, "revenue", *_estimates())


def trailing_year_kpis(daily: DataFrame) -> DataFrame:
    """Each month's totals over it and the 11 months before, for the total, regions, categories and pairs of both.

    Days are merged into months and these into the four levels first, so only a few
    rows per month are repeated for the twelve windows they count in.
    """
    monthly = daily.groupBy(month_start("order_date").alias("month"), "region", "category").agg(*_merged())
    levels = monthly.groupingSets(
        [["month"], ["month", "region"], ["month", "category"], ["month", "region", "category"]], "month", "region", "category"
    ).agg(
        F.when(F.grouping("category") == 0, F.when(F.grouping("region") == 0, "region_category").otherwise("category"))
        .otherwise(F.when(F.grouping("region") == 0, "region").otherwise("total")).alias("level"),
        *_merged(),
    )
    last_month = F.trunc(daily.agg(F.max("order_date").alias("last")).scalar(), "month")
    windows = F.sequence(F.col("month"), F.least(F.add_months("month", 11), last_month), F.expr("INTERVAL 1 MONTH"))
    keys = ["month", "level", "region", "category"]
    return levels.withColumn("month", F.explode(windows)).groupBy(*keys).agg(*_merged()).select(*keys, "revenue", *_estimates())
