"""Forecasting and segmentation on small inputs built by the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecast, segmentation
from tillroll.plans.models import check_series

SEASON = [-50, -40, -30, -20, -10, 0, 0, 10, 20, 30, 40, 50]
EXPECTED_2026 = [1320.0, 1340.0, 1360.0, 1380.0, 1400.0, 1420.0]


def _month(t: int) -> date:
    return date(2023 + (t - 1) // 12, (t - 1) % 12 + 1, 1)


def _series(spark, scale: float = 1.0, key: str | None = None, months: int = 36):
    rows = [(key, _month(t), scale * (1000 + 10 * t + SEASON[(t - 1) % 12])) for t in range(1, months + 1)]
    return spark.createDataFrame(rows, "series string, month date, revenue double")


def test_fitted_model_continues_trend_plus_season_exactly():
    y = np.array([1000 + 10 * t + SEASON[(t - 1) % 12] for t in range(1, 37)], dtype=float)
    model = forecast.fit_series(y)
    predicted = [model["level"] + h * model["trend"] + model["seasonals"][h - 1] for h in range(1, 7)]
    assert np.allclose(predicted, EXPECTED_2026, atol=1e-6)
    assert model["sse"] < 1e-6


def test_fitted_error_not_above_fixed_weight_error():
    rng = np.random.default_rng(7)
    y = np.array([1000 + 10 * t + SEASON[(t - 1) % 12] for t in range(1, 49)], dtype=float) + rng.normal(0, 25, 48)
    fitted = forecast.fit_series(y)
    _, fixed_sse = forecast._solve(y / 1.0, np.array([0.4]), np.array([0.1]), np.array([0.2]), 12)
    assert fitted["sse"] <= fixed_sse[0] + 1e-6


def test_spark_fit_per_series_in_parallel(spark):
    monthly = _series(spark, 1.0, "a").unionByName(_series(spark, 2.0, "b"))
    models = forecast.fit_holt_winters(forecast.series_arrays(monthly, ["series"]), ["series"])
    out = forecast.forecast_from_models(models, ["series"], 6).orderBy("series", "month").collect()
    assert [r.month for r in out[:6]] == [date(2026, m, 1) for m in range(1, 7)]
    assert np.allclose([r.revenue for r in out[:6]], EXPECTED_2026, atol=1e-4)
    assert np.allclose([r.revenue for r in out[6:]], [2 * v for v in EXPECTED_2026], atol=1e-4)


def test_fixed_weight_forecast_continues_noiseless_series(spark):
    out = forecast.fixed_forecast(forecast.series_arrays(_series(spark)), horizon=6).orderBy("month").collect()
    assert np.allclose([r.revenue for r in out], EXPECTED_2026, atol=1e-6)


def test_series_check_rejects_gaps_and_short_series(spark):
    full = _series(spark).drop("series")
    check_series(full)
    with pytest.raises(ValueError, match="missing"):
        check_series(full.where(F.col("month") != date(2024, 6, 1)))
    with pytest.raises(ValueError, match="23 months"):
        check_series(full.where(F.col("month") < _month(24)))


def test_average_rank_splits_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0)], "id int, v double")
    ranks = dict(df.select("id", segmentation._average_rank("v").alias("r")).collect())
    assert ranks == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}


CENTRES = [
    (10, 12, 3000, "Champions"),
    (40, 6, 1200, "Loyal Mid-Value"),
    (300, 3, 500, "At Risk"),
    (120, 1, 100, "New / Low-Value"),
]


def _planted_rfm(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, (rec, freq, mon, _) in enumerate(CENTRES):
        for i in range(25):
            rows.append(
                (f"C{g}-{i:02d}", int(rec + rng.integers(-2, 3)), int(freq), Decimal(str(round(mon * (1 + rng.normal(0, 0.01)), 2))))
            )
    rows.append(("C-refund", 5, 1, Decimal("-20.00")))
    return spark.createDataFrame(rows, "customer_id string, recency_days int, frequency bigint, monetary decimal(28,2)")


def test_planted_groups_get_their_labels(spark):
    segments = segmentation.segment_customers(_planted_rfm(spark)).collect()
    by_customer = {r.customer_id: r.segment for r in segments}
    assert by_customer.pop("C-refund") is None
    for g, (_, _, _, label) in enumerate(CENTRES):
        assert {by_customer[f"C{g}-{i:02d}"] for i in range(25)} == {label}


def test_every_point_is_nearest_its_own_cluster_mean(spark):
    points = segmentation.standardized_rfm(_planted_rfm(spark))
    clusters = segmentation.kmeans_clusters(points, k=4)
    joined = points.join(clusters, "customer_id").toPandas()
    feats = joined[list(segmentation.FEATURES)].to_numpy()
    means = {c: feats[joined["cluster"] == c].mean(axis=0) for c in sorted(joined["cluster"].unique())}
    assert len(means) == 4
    for row, c in zip(feats, joined["cluster"]):
        own = np.linalg.norm(row - means[c])
        assert all(own <= np.linalg.norm(row - m) + 1e-9 for m in means.values())


def test_clusters_do_not_depend_on_input_partitioning(spark):
    points = segmentation.standardized_rfm(_planted_rfm(spark))
    a = segmentation.kmeans_clusters(points, k=4).toPandas()
    b = segmentation.kmeans_clusters(points.repartition(7).orderBy(F.rand(5)), k=4).toPandas()
    pairs = a.merge(b, on="customer_id")
    assert pairs.groupby("cluster_x")["cluster_y"].nunique().max() == 1


def test_kmeans_on_real_buyers_is_a_fixed_point(spark, data_dir):
    import os

    from tillroll.plans import models

    root = os.path.join(data_dir, "sf0.001")
    points = models.standardized_rfm_features(spark, root)
    clusters = segmentation.kmeans_clusters(points, k=4)
    joined = points.join(clusters, "customer_id").toPandas()
    feats = joined[list(segmentation.FEATURES)].to_numpy()
    labels = joined["cluster"].to_numpy()
    means = {c: feats[labels == c].mean(axis=0) for c in np.unique(labels)}
    assert len(means) == 4
    for row, c in zip(feats, labels):
        own = np.linalg.norm(row - means[c])
        assert all(own <= np.linalg.norm(row - m) + 1e-9 for m in means.values())
    cost = sum(float(np.sum((feats[labels == c] - m) ** 2)) for c, m in means.items())
    rng = np.random.default_rng(0)
    for _ in range(20):
        # Plain Lloyd iterations from random starts: the fitted cost must be within 5% of the best found.
        centres = feats[rng.choice(len(feats), 4, replace=False)]
        for _ in range(100):
            assign = np.argmin(((feats[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
            centres = np.array([feats[assign == j].mean(axis=0) if np.any(assign == j) else centres[j] for j in range(4)])
        other = sum(float(np.sum((feats[assign == j] - centres[j]) ** 2)) for j in range(4))
        assert cost <= other * 1.05


def test_segments_are_computed_from_one_reading_of_the_buyers(spark, tmp_path):
    _planted_rfm(spark).write.parquet(str(tmp_path / "rfm"))
    segments = segmentation.segment_customers(spark.read.parquet(str(tmp_path / "rfm")))
    assert "parquet" not in segments._jdf.queryExecution().executedPlan().toString()
