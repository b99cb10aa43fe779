"""Additive Holt-Winters forecasting of monthly revenue, one model per series in parallel.

Model (additive trend, additive season of period ``m``, no damping)::

    level   l[t] = alpha * (y[t] - s[t-m]) + (1 - alpha) * (l[t-1] + b[t-1])
    trend   b[t] = beta * (l[t] - l[t-1]) + (1 - beta) * b[t-1]
    season  s[t] = gamma * (y[t] - l[t-1] - b[t-1]) + (1 - gamma) * s[t-m]
    forecast f[T+h] = l[T] + h * b[T] + s[T - m + h]      (h <= m)

Two ways to get the weights and starting state:

* ``fixed_forecast``: given weights and the classic starting rule (means of
  the first two seasons).  The recursion runs as a Spark ``aggregate`` over
  each series' month array, entirely inside the JVM.
* ``fit_holt_winters``: weights with ``0 <= beta <= alpha <= 1`` and
  ``0 <= gamma <= 1 - alpha`` and the ``m + 2`` starting values minimise the
  sum of squared one-step errors.  For fixed weights the errors are linear in
  the starting values, so those come from a least-squares solve; the weights
  come from a coarse-to-fine grid.  Each series is fitted in its own
  ``applyInPandas`` group; a group is one series of months, so its size is
  bounded by the length of the history, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = 12

# Weight search: a full grid with step 0.1, then finer grids around the best
# point so far (step, half-width).
GRID_STAGES = ((0.1, None), (0.02, 0.1), (0.005, 0.02))


def series_arrays(monthly: DataFrame, keys: Sequence[str] = (), value: str = "revenue") -> DataFrame:
    """One row per series: ``(*keys, first_month, last_month, y)`` with ``y`` ordered by month.

    ``monthly`` must be gap-free (see ``timeseries.densify_months``).
    """
    points = F.sort_array(F.collect_list(F.struct("month", F.col(value).cast("double").alias("v"))))
    return (
        monthly.groupBy(*keys)
        .agg(points.alias("points"))
        .select(
            *keys,
            F.col("points")[0]["month"].alias("first_month"),
            F.element_at("points", -1)["month"].alias("last_month"),
            F.transform("points", lambda p: p["v"]).alias("y"),
        )
    )


def _fixed_state(alpha: float, beta: float, gamma: float, m: int) -> Column:
    """Final ``(l, b, s)`` struct of the recursion over array column ``y``.

    ``s`` is circular: the seasonal of time ``t`` (0-based) lives at ``t % m``.
    """
    start = f"""
    named_struct(
      'l', CAST(m1 - (({m} + 1) / 2.0) * ((m2 - m1) / {m}) AS DOUBLE),
      'b', CAST((m2 - m1) / {m} AS DOUBLE),
      's', transform(slice(y, 1, {m}), (x, i) -> CAST(x - (m1 - (({m} + 1) / 2.0) * ((m2 - m1) / {m}))
                                                         - (i + 1) * ((m2 - m1) / {m}) AS DOUBLE)))
    """
    step = f"""
    (acc, t) -> named_struct(
      'l', {alpha} * (y[t] - acc.s[t % {m}]) + (1 - {alpha}) * (acc.l + acc.b),
      'b', {beta} * ({alpha} * (y[t] - acc.s[t % {m}]) + (1 - {alpha}) * (acc.l + acc.b) - acc.l)
           + (1 - {beta}) * acc.b,
      's', transform(acc.s, (v, j) -> IF(j = t % {m}, {gamma} * (y[t] - acc.l - acc.b) + (1 - {gamma}) * v, v)))
    """
    return F.expr(f"aggregate(sequence(0, size(y) - 1), {start}, {step})")


def fixed_forecast(
    series: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = 0.4,
    beta: float = 0.1,
    gamma: float = 0.2,
    horizon: int = 6,
    period: int = PERIOD,
) -> DataFrame:
    """Point forecasts ``(*keys, month, revenue)`` from fixed weights.

    ``series`` comes from ``series_arrays``.  Start: ``m1`` and ``m2`` are the
    means of the first two seasons, ``b0 = (m2 - m1) / m``,
    ``l0 = m1 - (m + 1) / 2 * b0`` and ``s[i - m] = y[i] - l0 - i * b0``.
    Series shorter than two seasons get no rows.
    """
    if horizon > period:
        raise ValueError("horizon cannot exceed one season")
    m = period

    def season_mean(first: int) -> Column:
        return F.aggregate(F.slice("y", first, m), F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(m))

    ready = series.where(F.size("y") >= 2 * m).withColumn("m1", season_mean(1)).withColumn("m2", season_mean(m + 1))
    state = ready.select(*keys, "last_month", F.size("y").alias("n"), _fixed_state(alpha, beta, gamma, m).alias("st"))
    steps = state.select(*keys, "last_month", "n", "st", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    seasonal = F.expr(f"st.s[(n + h - 1) % {m}]")
    return steps.select(
        *keys,
        F.add_months("last_month", F.col("h")).alias("month"),
        (F.col("st.l") + F.col("h") * F.col("st.b") + seasonal).alias("revenue"),
    )


# --- least-squares fit -------------------------------------------------------------


def _one_step_basis(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, m: int):
    """One-step predictions as an affine function of the starting state, per weight triple.

    Returns ``(v, M)`` with shapes ``(P, T)`` and ``(P, T, m + 2)`` so that the
    predictions for starting state ``x0 = (l, b, s[1-m..0])`` are ``v + M @ x0``.
    Column 0 of the simulated state block carries the data with a zero start;
    columns 1..m+2 carry a unit start with zero data.
    """
    p, t_len, k = alpha.shape[0], y.shape[0], m + 2
    state = np.zeros((p, k, k + 1))
    state[:, :, 1:] = np.eye(k)[None, :, :]
    a, b_, g = alpha[:, None], beta[:, None], gamma[:, None]
    preds = np.empty((p, t_len, k + 1))
    drive = np.zeros(k + 1)
    for t in range(t_len):
        lvl, trd, s0 = state[:, 0, :], state[:, 1, :], state[:, 2, :]
        preds[:, t, :] = lvl + trd + s0
        drive[0] = y[t]
        new_l = a * (drive - s0) + (1 - a) * (lvl + trd)
        new_b = b_ * (new_l - lvl) + (1 - b_) * trd
        new_s = g * (drive - lvl - trd) + (1 - g) * s0
        state = np.concatenate([new_l[:, None], new_b[:, None], state[:, 3:, :], new_s[:, None]], axis=1)
    return preds[:, :, 0], preds[:, :, 1:]


def _solve(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, m: int):
    v, basis = _one_step_basis(y, alpha, beta, gamma, m)
    target = y[None, :] - v
    x0 = np.einsum("pkt,pt->pk", np.linalg.pinv(basis), target)
    resid = target - np.einsum("ptk,pk->pt", basis, x0)
    return x0, np.einsum("pt,pt->p", resid, resid)


def _grid(center: tuple[float, float, float] | None, step: float, reach: float | None):
    if center is None:
        axis = np.round(np.arange(0.0, 1.0 + 1e-9, step), 10)
        a, b, g = np.meshgrid(axis, axis, axis, indexing="ij")
    else:
        offs = np.arange(-reach, reach + 1e-9, step)
        a, b, g = np.meshgrid(center[0] + offs, center[1] + offs, center[2] + offs, indexing="ij")
    a, b, g = np.round(a.ravel(), 10), np.round(b.ravel(), 10), np.round(g.ravel(), 10)
    ok = (a >= 0) & (a <= 1) & (b >= 0) & (b <= a + 1e-12) & (g >= 0) & (g <= 1 - a + 1e-12)
    return np.clip(a[ok], 0, 1), np.clip(b[ok], 0, 1), np.clip(g[ok], 0, 1)


def _final_state(y: np.ndarray, alpha: float, beta: float, gamma: float, x0: np.ndarray) -> tuple[float, float, list[float]]:
    """Level, trend and seasonals (oldest first) after the last month, from the starting state."""
    level, trend, seas = x0[0], x0[1], list(x0[2:])
    for obs in y:
        s0 = seas[0]
        new_l = alpha * (obs - s0) + (1 - alpha) * (level + trend)
        new_b = beta * (new_l - level) + (1 - beta) * trend
        seas = seas[1:] + [gamma * (obs - level - trend) + (1 - gamma) * s0]
        level, trend = new_l, new_b
    return level, trend, seas


def fit_series(y: np.ndarray, period: int = PERIOD) -> dict:
    """Least-squares Holt-Winters fit of one series (NumPy, runs inside a Spark task).

    Returns weights, the final level, trend and the last ``period`` seasonals
    (oldest first), and the sum of squared one-step errors.
    """
    y = np.asarray(y, dtype=float)
    scale = max(float(np.max(np.abs(y))), 1.0)
    ys = y / scale
    center = None
    for step, reach in GRID_STAGES:
        a, b, g = _grid(center, step, reach)
        x0, sse = _solve(ys, a, b, g, period)
        i = int(np.argmin(sse))
        center = (float(a[i]), float(b[i]), float(g[i]))
        best = (*center, x0[i], float(sse[i]))
    alpha, beta, gamma, x0, sse = best
    level, trend, seas = _final_state(ys, alpha, beta, gamma, x0)
    return {
        "alpha": alpha,
        "beta": beta,
        "gamma": gamma,
        "level": level * scale,
        "trend": trend * scale,
        "seasonals": [s * scale for s in seas],
        "sse": sse * scale * scale,
    }


MODEL_FIELDS = (
    "last_month date, months int, alpha double, beta double, gamma double, "
    "level double, trend double, seasonals array<double>, sse double"
)


def fit_holt_winters(series: DataFrame, keys: Sequence[str] = (), period: int = PERIOD) -> DataFrame:
    """Fit one model per series: ``(*keys, last_month, months, alpha, beta, gamma, level, trend, seasonals, sse)``.

    ``series`` comes from ``series_arrays``; series shorter than two seasons
    are skipped.  Each series is one ``applyInPandas`` group, so fitting runs
    in parallel over series.
    """
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields if f.name in keys)
    schema = f"{key_schema + ', ' if key_schema else ''}{MODEL_FIELDS}"

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, rec in pdf.iterrows():
            y = np.asarray(rec["y"], dtype=float)
            if y.shape[0] < 2 * period:
                continue
            model = fit_series(y, period)
            rows.append({**{k: rec[k] for k in keys}, "last_month": rec["last_month"], "months": int(y.shape[0]), **model})
        columns = [*keys, "last_month", "months", "alpha", "beta", "gamma", "level", "trend", "seasonals", "sse"]
        return pd.DataFrame(rows, columns=columns)

    ready = series.where(F.size("y") >= 2 * period)
    if keys:
        return ready.groupBy(*keys).applyInPandas(fit_group, schema)
    return ready.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(fit_group, schema)


def forecast_from_models(models: DataFrame, keys: Sequence[str] = (), horizon: int = 6) -> DataFrame:
    """Point forecasts ``(*keys, month, revenue)`` for the ``horizon`` months after each series."""
    steps = models.select(*keys, "last_month", "level", "trend", "seasonals", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        *keys,
        F.add_months("last_month", F.col("h")).alias("month"),
        (F.col("level") + F.col("h") * F.col("trend") + F.element_at("seasonals", F.col("h"))).alias("revenue"),
    )
