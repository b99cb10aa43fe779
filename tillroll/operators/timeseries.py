"""Monthly revenue series, gap filling, month-over-month growth and series checks.

Lines are reduced to one row per (keys, month) first; everything after that
works on those few rows.  ``keys`` lets one call compute a series per region or
category at once; null key values form a series of their own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, ratio_or_null, round_ratio_half_away

MONEY = "decimal(28,2)"


def monthly_revenue(lines: DataFrame, keys: Sequence[str] = (), with_units: bool = False) -> DataFrame:
    """Revenue (and optionally units) per month start; months without lines are absent."""
    aggs = [F.sum("net_amount").cast(MONEY).alias("revenue")]
    if with_units:
        aggs.append(F.sum("quantity").cast("bigint").alias("units_sold"))
    return lines.groupBy(*keys, month_start("order_date").alias("month")).agg(*aggs)


def densify_months(monthly: DataFrame, keys: Sequence[str] = (), values: Sequence[str] = ("revenue",)) -> DataFrame:
    """Fill the months between each series' first and last month with zeros.

    Every row is repeated up to the month before the series' next one, with its
    values on the first repeat only, so the monthly rows are read once.
    """
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = monthly.withColumn("_months", F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).withColumnRenamed("month", "_own")
    each = months.select("*", F.explode("_months").alias("month"))
    own = F.col("month") == F.col("_own")
    return each.select(*keys, "month", *[F.when(own, F.col(v)).otherwise(F.lit(0).cast(monthly.schema[v].dataType)).alias(v) for v in values])


def monthly_revenue_dense(lines: DataFrame, keys: Sequence[str] = (), with_units: bool = False) -> DataFrame:
    """Monthly revenue with every month of each series' span present, empty months 0."""
    values = ["revenue", "units_sold"] if with_units else ["revenue"]
    return densify_months(monthly_revenue(lines, keys, with_units), keys, values)


def mom_growth(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Growth in percent against the previous month that has sales.

    ``month`` is ``yyyy-MM`` text.  The percentage is computed from the exact
    sums and rounded half away from zero to 2 places; null on a series' first
    month or when the previous revenue is 0.
    """
    keys = list(keys)
    monthly = monthly_revenue(lines, keys)
    prev = F.lag("revenue").over(Window.partitionBy(*keys).orderBy("month"))
    with_prev = monthly.withColumn("previous", prev)
    pct = round_ratio_half_away(
        (F.col("revenue") - F.col("previous")) * F.lit(100), F.col("previous"), places=2, num_scale=2, den_scale=2
    )
    return with_prev.select(
        *keys, F.date_format("month", "yyyy-MM").alias("month"), "revenue", pct.alias("mom_growth_pct")
    )


def mom_growth_calendar(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Change against the previous calendar month, as a fraction, over gap-free months.

    Null on the first month and after an empty month; an empty month after a
    non-empty one gives -1.
    """
    keys = list(keys)
    dense = monthly_revenue_dense(lines, keys)
    prior = F.lag("revenue").over(Window.partitionBy(*keys).orderBy("month"))
    with_prior = dense.withColumn("prior", prior)
    growth = ratio_or_null(F.col("revenue") - F.col("prior"), F.col("prior"))
    return with_prior.select(*keys, "month", "revenue", growth.alias("mom_growth"))


def series_readiness(
    lines: DataFrame, scopes: Mapping[str, Sequence[str]], min_months: int = 24
) -> DataFrame:
    """Check each monthly series for gaps and length.

    ``scopes`` maps a scope name to its key columns (at most one): ``{"all": [],
    "category": ["category"]}``.  One row per series: first and last month with
    lines, months with lines, missing months in between, and whether it is
    usable for a seasonal forecast (no gaps and at least ``min_months``).
    """
    series = []
    for scope, keys in scopes.items():
        if len(keys) > 1:
            raise ValueError("a readiness scope takes at most one key column")
        key = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
        series.append(F.struct(F.lit(scope).alias("scope"), key.alias("series_key")))
    columns = sorted({key for keys in scopes.values() for key in keys})
    months = lines.select(month_start("order_date").alias("month"), *columns).distinct()
    stacked = (
        months.select("month", F.inline(F.array(*series))).distinct()
        .groupBy("scope", "series_key")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"))
    )
    span = F.months_between("last_month", "first_month").cast("bigint") + F.lit(1)
    return stacked.withColumn("missing_months", span - F.col("months")).withColumn(
        "usable", (F.col("missing_months") == 0) & (F.col("months") >= min_months)
    )
