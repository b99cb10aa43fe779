"""Forecast and segmentation reports over the raw tables (``(spark, root)`` functions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast, metrics, segmentation, timeseries
from tillroll.operators.current import sales_lines
from tillroll.sources import read_order_lines

MIN_MONTHS = 24


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(read_order_lines(spark, root))


def check_series(monthly: DataFrame, keys: Sequence[str] = (), min_months: int = MIN_MONTHS) -> None:
    """Raise ``ValueError`` naming every series with a gap or fewer than ``min_months`` months.

    Runs one small job over the monthly rows (one result row per series).
    """
    keys = list(keys)
    checks = monthly.groupBy(*keys).agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).alias("months")
    ).withColumn("span", F.months_between("last", "first").cast("int") + F.lit(1))
    bad = checks.where((F.col("span") != F.col("months")) | (F.col("months") < min_months)).collect()
    if bad:
        problems = []
        for row in bad:
            name = ", ".join(f"{k}={row[k]!r}" for k in keys) or "all sales"
            gaps = row["span"] - row["months"]
            problems.append(f"series [{name}]: {row['months']} months with sales, {gaps} missing in between")
        raise ValueError(f"cannot forecast: need gap-free series of at least {min_months} months; " + "; ".join(problems))


def revenue_forecast(lines: DataFrame, keys: Sequence[str] = (), horizon: int = 6, dense: bool = True) -> DataFrame:
    """History rows (``type='actual'``) plus fitted forecasts (``type='forecast'``).

    Revenue is a double rounded to cents.  With ``dense`` the series are
    gap-filled with zeros; otherwise a gap or a short series raises.
    Series shorter than two seasons get actual rows only.
    """
    keys = list(keys)
    monthly = timeseries.monthly_revenue(lines, keys)
    if not dense:
        check_series(monthly, keys)
        history = monthly
    else:
        history = timeseries.densify_months(monthly, keys)
    models = forecast.fit_holt_winters(forecast.series_arrays(history, keys), keys)
    predicted = forecast.forecast_from_models(models, keys, horizon)
    actual = history.select(
        *keys, "month", F.col("revenue").cast("double").alias("revenue"), F.lit("actual").alias("type")
    )
    future = predicted.select(*keys, "month", F.round("revenue", 2).alias("revenue"), F.lit("forecast").alias("type"))
    return actual.unionByName(future)


def fit_holt_winters(spark: SparkSession, root: str) -> DataFrame:
    """Fitted weights, final state and error of the overall monthly revenue series."""
    history = timeseries.monthly_revenue_dense(_sales(spark, root))
    return forecast.fit_holt_winters(forecast.series_arrays(history))


def holt_winters_fixed_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six-month forecast of overall revenue with weights 0.4 / 0.1 / 0.2."""
    history = timeseries.monthly_revenue_dense(_sales(spark, root))
    return forecast.fixed_forecast(forecast.series_arrays(history), alpha=0.4, beta=0.1, gamma=0.2, horizon=6)


def fixed_forecast_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Six-month fixed-weight forecast for every region's series in parallel."""
    history = timeseries.monthly_revenue_dense(_sales(spark, root), ["region"])
    return forecast.fixed_forecast(forecast.series_arrays(history, ["region"]), ["region"])


def forecast_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Actual rows per region plus a fitted six-month forecast for regions with 24+ months."""
    return revenue_forecast(_sales(spark, root), ["region"])


def forecast_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Fitted six-month forecast per category (categories with 24+ months)."""
    return revenue_forecast(_sales(spark, root), ["category"]).where(F.col("type") == "forecast").drop("type")


def standardized_rfm_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled recency, log frequency and log spend of buyers with positive spend."""
    return segmentation.standardized_rfm(metrics.rfm_metrics(_sales(spark, root)))


def kmeans_rfm_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means clusters of buyers on the scaled RFM features."""
    return segmentation.kmeans_clusters(standardized_rfm_features(spark, root), k=4)


def label_rfm_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's mean raw recency, frequency and spend, RFM score and name."""
    rfm = metrics.rfm_metrics(_sales(spark, root))
    clusters = segmentation.kmeans_clusters(segmentation.standardized_rfm(rfm), k=4)
    return segmentation.label_clusters(rfm.join(clusters, "customer_id"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM segments of every buyer (null segment for spend at or below 0)."""
    return segmentation.segment_customers(metrics.rfm_metrics(_sales(spark, root)))

