"""Reports over the raw tables: each function reads the tables below ``root`` and
returns the report as a lazy ``DataFrame``.

Money columns stay exact decimals; the order of rows is part of a report only
where its docstring says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, baskets, filters, history, metrics, quality, star, timeseries
from tillroll.operators.current import current_lines, sales_lines
from tillroll.sources import read_customer_master, read_order_lines, read_product_catalog


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(read_order_lines(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, orders, average order value and distinct buyers (one row)."""
    return metrics.headline_kpis(_sales(spark, root))


def kpis_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs per normalised region."""
    return metrics.kpis_by_region(_sales(spark, root))


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct orders per region, highest revenue first."""
    return metrics.revenue_by_region(_sales(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units sold per category, highest revenue first."""
    return metrics.revenue_by_category(_sales(spark, root))


def region_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, distinct orders and units per (region, category) pair."""
    return metrics.region_category_revenue(_sales(spark, root))


def region_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each region's revenue and share of the total."""
    return metrics.region_revenue_share(_sales(spark, root))


def discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean line discount, discount given, gross and net revenue per category."""
    return metrics.discount_summary(_sales(spark, root), "category")


def discount_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Discount effect per region, with the weighted discount rate."""
    return metrics.discount_summary(_sales(spark, root), "region", with_rate=True)


def discount_rate_overall(spark: SparkSession, root: str) -> DataFrame:
    """Weighted discount rate of the whole business (one row)."""
    return metrics.discount_rate(_sales(spark, root))


def discount_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Weighted discount rate per category."""
    return metrics.discount_rate(_sales(spark, root), ["category"])


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top ten (product, category) groups by revenue, ranked."""
    return metrics.top_products(_sales(spark, root), 10)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products by revenue within each category."""
    return metrics.top_products_per_category(_sales(spark, root), 3)


def category_product_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Category / product matrix with subtotals and a grand total."""
    return metrics.category_product_matrix(_sales(spark, root))


def top_products_matrix(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """The category / product matrix over the ``top_n`` best-selling products only."""
    return metrics.category_product_matrix(_sales(spark, root), top_n)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many buy again in each later month."""
    return history.cohort_retention(_sales(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a product sold at one unit price."""
    return history.product_price_history(_sales(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What changed each category's revenue against the same month a year earlier."""
    return history.revenue_change_drivers(_sales(spark, root))


def revenue_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Each order month's revenue as known at the end of every later month."""
    return history.revenue_as_reported(read_order_lines(spark, root))


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """New customers per month and the revenue of their first month."""
    return metrics.new_customers_by_month(_sales(spark, root))


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend per buying customer."""
    return metrics.rfm_metrics(_sales(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest-spending customers with recency and frequency."""
    return metrics.top_customers_by_spend(metrics.rfm_metrics(_sales(spark, root)), 20)


def rfm_metrics_in_slice(
    spark: SparkSession, root: str, start: str = "2024-07-01", end: str = "2025-06-30"
) -> DataFrame:
    """RFM per customer on the lines of an order-date slice only."""
    sliced = filters.filter_sales(_sales(spark, root), start=start, end=end)
    return metrics.rfm_metrics(sliced)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order month; months without lines are absent."""
    return timeseries.monthly_revenue(_sales(spark, root)).orderBy("month")


def monthly_revenue_dense(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month from the first to the last month with sales, gaps as 0."""
    return timeseries.monthly_revenue_dense(_sales(spark, root)).orderBy("month")


def monthly_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (region, month) with lines."""
    return timeseries.monthly_revenue(_sales(spark, root), ["region"])


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per (category, month), gap-free inside each category's span."""
    return timeseries.monthly_revenue_dense(_sales(spark, root), ["category"], with_units=True)


def mom_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth in percent against the previous month that has sales."""
    return timeseries.mom_growth(_sales(spark, root)).orderBy("month")


def mom_growth_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Growth in percent per region against the region's previous month with sales."""
    return timeseries.mom_growth(_sales(spark, root), ["region"])


def mom_growth_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Change against the previous calendar month, as a fraction, gap-free."""
    return timeseries.mom_growth_calendar(_sales(spark, root)).orderBy("month")


def mom_growth_calendar_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Calendar month-over-month change per category, as a fraction."""
    return timeseries.mom_growth_calendar(_sales(spark, root), ["category"])


def monthly_series_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the overall and per-category monthly series can be forecast."""
    return timeseries.series_readiness(_sales(spark, root), {"all": [], "category": ["category"]})


def filter_choices(spark: SparkSession, root: str) -> DataFrame:
    """Values the dashboard filters offer: date span, regions and categories."""
    return filters.filter_choices(read_order_lines(spark, root))


def dashboard_slice_kpis(
    spark: SparkSession,
    root: str,
    start: str | None = "2023-01-01",
    end: str | None = "2024-06-30",
    regions: Sequence[str] | None = ("central", "pacific"),
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Headline KPIs inside a dashboard slice of dates, regions and categories."""
    sliced = filters.filter_sales(_sales(spark, root), start, end, regions, categories)
    return metrics.headline_kpis(sliced)


def dashboard_slice_breakdown(
    spark: SparkSession,
    root: str,
    start: str | None = "2023-01-01",
    end: str | None = "2024-06-30",
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = ("kitchen", "garden", "toys"),
) -> DataFrame:
    """Revenue by region and by category plus the top ten products, inside a slice.

    Rows are ``(breakdown, name, revenue, amount)``: ``amount`` is distinct
    orders for regions and units sold for categories and products.
    """
    sliced = filters.filter_sales(_sales(spark, root), start, end, regions, categories)
    by_region = metrics.revenue_and_orders(sliced, "region").select(
        F.lit("region").alias("breakdown"), F.col("region").alias("name"), "revenue", F.col("orders").alias("amount")
    )
    by_category = metrics.revenue_and_units(sliced, "category").select(
        F.lit("category").alias("breakdown"), F.col("category").alias("name"), "revenue", F.col("units_sold").alias("amount")
    )
    products = (
        sliced.groupBy("product_name")
        .agg(metrics.money_sum("net_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("amount"))
        .orderBy(F.col("revenue").desc(), F.col("product_name"))
        .limit(10)
        .select(F.lit("product").alias("breakdown"), F.col("product_name").alias("name"), "revenue", "amount")
    )
    return by_region.unionByName(by_category).unionByName(products)


def dashboard_slice_monthly(
    spark: SparkSession,
    root: str,
    start: str | None = "2022-01-01",
    end: str | None = "2024-12-31",
    regions: Sequence[str] | None = ("overseas",),
    categories: Sequence[str] | None = ("audio", "games"),
) -> DataFrame:
    """Monthly revenue trend inside a slice, empty months between sales as 0."""
    sliced = filters.filter_sales(_sales(spark, root), start, end, regions, categories)
    return timeseries.monthly_revenue_dense(sliced).orderBy("month")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_lines(read_order_lines(spark, root))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The customers table built from current lines."""
    return star.build_customers(_current(spark, root))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The products table built from current lines, with ids by first sale."""
    return star.build_products(_current(spark, root))


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """The orders table built from current lines."""
    return star.build_orders(_current(spark, root))


def _staged_current(spark: SparkSession, root: str) -> DataFrame:
    """Current lines computed once and checkpointed to the shared checkpoint folder.

    Used where several branches of one plan read the current lines, so the
    raw lines are de-duplicated (shuffled) once, not once per branch.
    """
    return _current(spark, root).checkpoint(eager=True)


def order_items_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order-items table: current lines with product ids and line numbers."""
    current = _staged_current(spark, root)
    return star.build_order_items(current, star.build_products(current))


def sales_fact_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines joined to order header, customer region and product category."""
    current = _staged_current(spark, root)
    return star.sales_fact(current, star.build_customers(current), star.build_products(current))


def calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the calendar years the orders span, with year, quarter, month start."""
    return star.calendar_dates(read_order_lines(spark, root))


def star_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """How many raw rows would break each key, uniqueness and not-null rule."""
    lines = read_order_lines(spark, root)
    return quality.star_constraint_report(lines, current_lines(lines))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids and product names on current lines missing from the master data."""
    return quality.orphan_references(
        _current(spark, root), read_customer_master(spark, root), read_product_catalog(spark, root)
    )


def reprice_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed amounts of every current line and whether the stored ones match."""
    return quality.reprice_lines(_current(spark, root))


def customer_first_orders(spark: SparkSession, root: str) -> DataFrame:
    """Signup date against first order date for every master customer."""
    return quality.customer_first_orders(_current(spark, root), read_customer_master(spark, root))


def sales_extract_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, current lines, date span, distinct customers and orders, late rows."""
    return quality.sales_extract_profile(read_order_lines(spark, root))


def order_line_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw row with each validation rule it breaks."""
    return quality.violations(quality.flag_rules(read_order_lines(spark, root)))


def approx_headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs with sketch-based distinct counts (exact revenue)."""
    return approx.approx_headline_kpis(_sales(spark, root))


def approx_monthly_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact monthly revenue with approximate distinct buyers and orders."""
    return approx.approx_monthly_unique_customers(_sales(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling products by revenue in one aggregation pass."""
    return approx.approx_top_products(_sales(spark, root), 10)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Orders shared by every two products, and how that compares with chance."""
    return baskets.product_pairs(_current(spark, root))
