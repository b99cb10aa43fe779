"""Revenue, order, product, customer and discount metrics over current lines.

Inputs are normalised current lines (see ``tillroll.operators.current``).
"Revenue" always means ``sum(net_amount)``; returns count negative.

Distinct counts of orders are taken in two steps, first per ``(keys, order_id)``
and then per ``keys``.  Current lines come hash-partitioned on ``order_id``, so
the first step needs no exchange, and several distinct counts in one report do
not multiply the rows through ``Expand``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, ratio_or_null, round_ratio_half_away

MONEY = "decimal(28,2)"


def money_sum(col: str) -> Column:
    """Exact decimal sum of a money column, as ``decimal(28,2)``."""
    return F.sum(col).cast(MONEY)


def combine_single_rows(*parts: DataFrame) -> DataFrame:
    """Merge one-row results that each fill different columns into one row.

    Used instead of joining single-row aggregates: the parts are stacked and
    each column keeps its only non-null value.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def kpis(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue, distinct orders, average order value and distinct buyers.

    With no keys this is one row, ``(null, 0, null, 0)`` for no lines.  The
    average order value is rounded half away from zero from the exact quotient.

    Lines are shuffled once (on ``order_id``, by ``current_lines``).  Each
    order becomes one row with its revenue and its set of buyers; those rows
    are spread over their buyers (revenue and the order count ride on the
    first) and summed per ``(keys, customer_id)``.  Partial aggregation leaves
    one row per buyer and task, so a buyer with a large share of all lines
    does not overload one task, and no second pass over the lines is needed.
    """
    keys = list(keys)
    per_order = lines.groupBy(*keys, "order_id").agg(
        F.sum("net_amount").alias("revenue"), F.collect_set("customer_id").alias("buyers")
    )
    spread = per_order.select(*keys, "revenue", F.posexplode_outer("buyers").alias("pos", "customer_id"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_buyer = (
        spread.select(
            *keys,
            "customer_id",
            F.when(first, F.col("revenue")).alias("revenue"),
            F.when(first, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n_orders"),
        )
        .groupBy(*keys, "customer_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("n_orders").alias("n_orders"))
    )
    totals = per_buyer.groupBy(*keys).agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("n_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
    )
    return totals.select(
        *keys,
        "total_revenue",
        "total_orders",
        round_ratio_half_away(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "unique_customers",
    )


def headline_kpis(lines: DataFrame) -> DataFrame:
    """One row: total revenue, orders, average order value and distinct buyers."""
    return kpis(lines)


def kpis_by_region(lines: DataFrame) -> DataFrame:
    """Headline KPIs per region (an order with lines in two regions counts in both)."""
    return kpis(lines, ["region"]).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_first())


def revenue_and_orders(lines: DataFrame, key: str) -> DataFrame:
    """Revenue and distinct orders per ``key``, highest revenue first."""
    per_order = lines.groupBy(key, "order_id").agg(F.sum("net_amount").alias("revenue"))
    return (
        per_order.groupBy(key)
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("revenue").desc(), F.col(key).asc_nulls_first())
    )


def revenue_by_region(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per region, highest revenue first."""
    return revenue_and_orders(lines, "region")


def revenue_and_units(lines: DataFrame, key: str) -> DataFrame:
    """Revenue and units sold per ``key``, highest revenue first."""
    return (
        lines.groupBy(key)
        .agg(money_sum("net_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold"))
        .orderBy(F.col("revenue").desc(), F.col(key).asc_nulls_first())
    )


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Revenue and units sold per category, highest revenue first."""
    return revenue_and_units(lines, "category")


def region_category_revenue(lines: DataFrame) -> DataFrame:
    """Cross-tab of revenue, distinct orders and units by (region, category)."""
    per_order = lines.groupBy("region", "category", "order_id").agg(
        F.sum("net_amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("region", "category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units_sold"),
    )


def share_of_total(totals: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Add each row's fraction of the column total (null when the total is 0).

    Meant for aggregated rows (regions, segments): the total is a window over
    the whole, already small, result.
    """
    everything = Window.partitionBy()
    return totals.withColumn(share, ratio_or_null(F.col(value), F.sum(value).over(everything)))


def region_revenue_share(lines: DataFrame) -> DataFrame:
    """Each region's revenue and its share of all revenue."""
    by_region = lines.groupBy("region").agg(money_sum("net_amount").alias("revenue"))
    return share_of_total(by_region, "revenue").orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_first())


def discount_summary(lines: DataFrame, key: str, with_rate: bool = False) -> DataFrame:
    """Unweighted mean line discount (percent), discount given, gross and net revenue.

    ``avg_discount_pct`` weighs every line the same and is rounded half away
    from zero from the exact mean.  ``with_rate`` adds the weighted rate,
    discount given over gross revenue.
    """
    sums = lines.groupBy(key).agg(
        F.sum("discount_pct").alias("pct_sum"),
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("discount_amount").alias("total_discount_given"),
        money_sum("gross_amount").alias("gross_revenue"),
        money_sum("net_amount").alias("net_revenue"),
    )
    cols = [
        F.col(key),
        round_ratio_half_away(F.col("pct_sum") * F.lit(100), F.col("n_lines")).alias("avg_discount_pct"),
        F.col("total_discount_given"),
        F.col("gross_revenue"),
        F.col("net_revenue"),
    ]
    if with_rate:
        cols.append(ratio_or_null(F.col("total_discount_given"), F.col("gross_revenue")).alias("discount_rate"))
    return sums.select(*cols).orderBy(F.col("total_discount_given").desc(), F.col(key).asc_nulls_first())


def discount_rate(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weighted discount rate: discount given over gross revenue, overall or per key."""
    sums = lines.groupBy(*by).agg(
        money_sum("discount_amount").alias("total_discount_given"),
        money_sum("gross_amount").alias("gross_revenue"),
    )
    return sums.withColumn("discount_rate", ratio_or_null(F.col("total_discount_given"), F.col("gross_revenue")))


def _product_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_name", "category").agg(
        money_sum("net_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold")
    )


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (product, category) groups with the highest revenue, ranked 1..n.

    Ties go to the smaller product name, then category (nulls first).  The
    top-k runs as a per-task top-k plus a final merge, so only ``n`` rows per
    task reach the last step.
    """
    order = [F.col("revenue").desc(), F.col("product_name").asc(), F.col("category").asc_nulls_first()]
    top = _product_totals(lines).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "product_name",
        "category",
        "revenue",
        "units_sold",
    )


def top_products_per_category(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by revenue within each category."""
    ranked = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    per_product = lines.groupBy("category", "product_name").agg(
        money_sum("net_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold")
    )
    return (
        per_product.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_name", "revenue", "units_sold")
    )


def category_product_matrix(lines: DataFrame, top_n: int | None = None) -> DataFrame:
    """Revenue and units by category and product, with category subtotals and a total.

    ``level`` is ``product``, ``category`` (product null) or ``total`` (both
    null).  Lines are first reduced to one row per (category, product) so the
    roll-up only multiplies those rows.  With ``top_n`` only the ``top_n``
    products by overall revenue are kept before totalling.
    """
    per_pair = lines.groupBy("category", "product_name").agg(
        F.sum("net_amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    if top_n is not None:
        best = (
            per_pair.groupBy("product_name")
            .agg(F.sum("revenue").alias("product_revenue"))
            .orderBy(F.col("product_revenue").desc(), F.col("product_name"))
            .limit(top_n)
        )
        per_pair = per_pair.join(best, "product_name", "left_semi")
    rolled = per_pair.rollup("category", "product_name").agg(
        F.grouping_id().alias("gid"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units_sold"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("product"))
        .when(F.col("gid") == 1, F.lit("category"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "category", "product_name", "revenue", "units_sold")


def new_customers_by_month(lines: DataFrame) -> DataFrame:
    """Customers whose first order falls in each month, and their first-month revenue.

    Lines are reduced to (customer, month) first; the first month and its
    revenue come from ``min`` / ``min_by`` over those rows, with no join back
    to the lines.
    """
    per_month = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("revenue"))
    )
    first = per_month.groupBy("customer_id").agg(
        F.min("month").alias("month"), F.min_by("revenue", "month").alias("revenue")
    )
    return (
        first.groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("revenue").cast(MONEY).alias("first_month_revenue"))
        .orderBy("month")
    )


def rfm_metrics(lines: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, highest spend first.

    ``recency_days`` counts whole days from the customer's latest order date to
    ``as_of``: by default the latest order date of all lines (null-customer
    lines included, which is why they are grouped too and dropped last).  It
    is a scalar subquery over the per-customer rows, whose line shuffle is
    the same exchange as the main query's and is reused.
    """
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("last_date"), F.sum("net_amount").alias("spend")
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("last_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast(MONEY).alias("monetary"),
    )
    if as_of is None:
        # The subquery keeps the spend total so it reads the same columns as
        # the main query; both then share one line shuffle.
        summary = per_customer.agg(F.struct(F.max("last_order_date").alias("latest"), F.sum("monetary").alias("spend")).alias("s"))
        latest = summary.scalar().getField("latest")
    elif isinstance(as_of, str):
        latest = F.to_date(F.lit(as_of))
    else:
        latest = as_of
    return per_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.datediff(latest, F.col("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
    ).orderBy(F.col("monetary").desc(), F.col("customer_id"))


def top_customers_by_spend(rfm: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest spend (ties by id), ranked 1..n."""
    order = [F.col("monetary").desc(), F.col("customer_id").asc()]
    top = rfm.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
    )
