"""Back-test of the Holt-Winters forecast: refit it at every past month and compare.

A history that ends earlier is the start of the longer one.  So each choice of
smoothing weights runs over a series once, and the least-squares equations for the
starting state, added up month by month, give its error at every past month.  The
best choices of that coarse search are then refined for each month on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.forecast import PERIOD, _final_state, _grid, _one_step_basis, _solve

#: Step of the coarse search, starts that are refined, and the step at which refining ends.
COARSE, STARTS, FINE = 0.05, 5, 0.001
#: Weight choices that run over a series together, which bounds the memory of a task.
AT_ONCE = 400


def _errors_by_month(y: np.ndarray, weights: np.ndarray, first: int, period: int) -> np.ndarray:
    """Least sum of squared one-step errors for each weight choice (rows) over the first ``first``, ``first + 1``, ... months."""
    found = []
    for low in range(0, len(weights), AT_ONCE):
        fixed, basis = _one_step_basis(y, *weights[low : low + AT_ONCE].T, period)
        # The level is left out: moving it and all seasonals against each other changes nothing.
        rows = np.concatenate([basis[:, :, 1:], (y - fixed)[:, :, None]], axis=2)
        sums = np.cumsum(rows[:, :, :, None] * rows[:, :, None, :], axis=1)[:, first - 1 :]
        left, right = sums[..., :-1, :-1], sums[..., :-1, -1]
        explained = np.einsum("...i,...ij,...j", right, np.linalg.pinv(left, rcond=1e-12, hermitian=True), right)
        found.append(sums[..., -1, -1] - explained)
    return np.concatenate(found)


def _refined(y: np.ndarray, start: np.ndarray, period: int) -> tuple[float, tuple[float, float, float], np.ndarray]:
    """The lowest error around a weight choice, moving to the best neighbour and halving the step when there is none."""
    center, step, best = tuple(map(float, start)), COARSE / 2, (np.inf, tuple(start), np.zeros(period + 2))
    while step >= FINE:
        a, b, g = _grid(center, step, step)
        states, errors = _solve(y, a, b, g, period)
        i = int(np.argmin(errors))
        if errors[i] < best[0] * (1 - 1e-9):
            moved = (a[i], b[i], g[i]) != center
            center = (float(a[i]), float(b[i]), float(g[i]))
            best = (float(errors[i]), center, states[i])
            if moved:
                continue
        step /= 2
    return best


def refit_at_every_month(y: np.ndarray, first: int, last: int, horizon: int, period: int = PERIOD) -> Iterator[tuple[int, tuple[float, float, float], list[float]]]:
    """(months, weights, forecasts) of models that see only the first ``first`` to ``last`` months.

    Later months change neither the weights nor the forecasts.
    """
    scale = max(float(np.abs(y[:first]).max()), 1.0)
    y = y / scale
    weights = np.stack(_grid(None, COARSE, None), axis=1)
    errors = _errors_by_month(y[:last], weights, first, period)
    for months in range(first, last + 1):
        starts = weights[np.argsort(errors[:, months - first], kind="stable")[:STARTS]]
        _, chosen, state = min((_refined(y[:months], start, period) for start in starts), key=lambda found: found[0])
        level, trend, seasonals = _final_state(y[:months], *chosen, state)
        yield months, chosen, [(level + h * trend + seasonals[h - 1]) * scale for h in range(1, horizon + 1)]


def past_forecasts(series: DataFrame, keys: Sequence[str], min_months: int = 36, horizon: int = 6, period: int = PERIOD) -> DataFrame:
    """``(*keys, origin, month, actual, forecast, alpha, beta, gamma)`` for each past month and month ahead.

    ``series`` comes from ``forecast.series_arrays``.  An origin has at least
    ``min_months`` months up to it and ``horizon`` after it; shorter series give no rows.
    Series are fitted in parallel, each as one group of months.
    """
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields if f.name in keys)
    columns = ["first_month", "months", "ahead", "actual", "forecast", "alpha", "beta", "gamma"]

    def refit(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, own in group.iterrows():
            y = np.asarray(own["y"], dtype=float)
            for months, weights, forecasts in refit_at_every_month(y, min_months, len(y) - horizon, horizon, period):
                for ahead, forecast in enumerate(forecasts, 1):
                    rows.append([*[own[k] for k in keys], own["first_month"], months, ahead, y[months + ahead - 1], forecast, *weights])
        return pd.DataFrame(rows, columns=[*keys, *columns])

    schema = f"{key_schema}, first_month date, months int, ahead int, actual double, forecast double, alpha double, beta double, gamma double"
    refitted = series.where(F.size("y") >= min_months + horizon).groupBy(*keys).applyInPandas(refit, schema)
    return refitted.select(
        *keys,
        F.add_months("first_month", F.col("months") - 1).alias("origin"),
        F.add_months("first_month", F.col("months") - 1 + F.col("ahead")).alias("month"),
        F.col("actual").cast("decimal(28,2)").alias("actual"),
        "forecast",
        "alpha",
        "beta",
        "gamma",
    )


def forecast_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean absolute error of past forecasts per series and months ahead."""
    ahead = F.months_between("month", "origin").cast("int").alias("months_ahead")
    return forecasts.groupBy(*keys, ahead).agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mean_absolute_error"))
