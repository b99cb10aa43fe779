"""Refitted past forecasts: their weights, what they may see, and their stored errors."""

from __future__ import annotations

import os

import numpy as np

from tillroll.operators.backtest import refit_at_every_month
from tillroll.operators.forecast import _grid, _solve
from tillroll.plans import jobs


def made_up_series(months: int = 44, seed: int = 2) -> np.ndarray:
    rng = np.random.default_rng(seed)
    t = np.arange(months)
    return 5000 + 60 * t + 900 * np.sin(t * np.pi / 6) + np.cumsum(rng.normal(0, 150, months)) + rng.normal(0, 200, months)


def test_weights_are_within_one_percent_of_the_best():
    y = made_up_series()
    dense = _grid(None, 0.025, None)
    for months, weights, _ in refit_at_every_month(y, 36, 38, 6):
        scaled = y[:months] / y.max()
        lowest = min(_solve(scaled, *(w[i : i + 2000] for w in dense), 12)[1].min() for i in range(0, len(dense[0]), 2000))
        alpha, beta, gamma = weights
        assert 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha + 1e-12
        assert _solve(scaled, *[np.array([w]) for w in weights], 12)[1][0] <= 1.01 * lowest


def test_later_months_change_no_forecast():
    y = made_up_series()
    other = np.append(y[:38], y[38:] * 7)
    assert list(refit_at_every_month(y, 36, 38, 6)) == list(refit_at_every_month(other, 36, 40, 6))[:3]


def test_stored_backtest(spark, data_dir, scratch):
    rows = jobs.backtest_revenue_forecasts(spark, os.path.join(data_dir, "sf0.001"), scratch).collect()
    assert rows and len({(r.region, r.origin, r.month) for r in rows}) == len(rows)
    actual = {(r.region, r.month): r.revenue for r in jobs.monthly_revenue_dense(_lines(spark, data_dir), ["region"]).collect()}
    assert all(actual[r.region, r.month] == r.actual for r in rows)
    errors = {(r.region, r.months_ahead): r.mean_absolute_error for r in spark.read.parquet(f"{scratch}/errors").collect()}
    region = rows[0].region
    ahead = lambda r: (r.month.year - r.origin.year) * 12 + r.month.month - r.origin.month
    misses = [abs(float(r.actual) - r.forecast) for r in rows if r.region == region and ahead(r) == 3]
    assert abs(errors[region, 3] - np.mean(misses)) < 1e-6


def _lines(spark, data_dir):
    return jobs.normalized_lines(jobs.current_lines(jobs.read_order_lines(spark, os.path.join(data_dir, "sf0.001"))))
