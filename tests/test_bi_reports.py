"""Reports over stored segments and forecasts, checked against plain pandas on built rows."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pandas as pd

from tillroll.operators import segmentation
from tillroll.plans import jobs

# Made-up segments for the test: ten customers over three segments and one unsegmented.
SEGMENTS = [
    ("C01", 5, 12, D("3000.00"), "Champions"),
    ("C02", 9, 10, D("2500.50"), "Champions"),
    ("C03", 40, 6, D("1200.00"), "Loyal Mid-Value"),
    ("C04", 35, 5, D("1100.00"), "Loyal Mid-Value"),
    ("C05", 50, 7, D("1100.00"), "Loyal Mid-Value"),
    ("C06", 300, 3, D("500.00"), "At Risk"),
    ("C07", 280, 2, D("450.25"), "At Risk"),
    ("C08", 310, 3, D("480.00"), "At Risk"),
    ("C09", 320, 1, D("90.00"), "At Risk"),
    ("C10", 12, 1, D("-20.00"), None),
]
SCHEMA = "customer_id string, recency_days int, frequency bigint, monetary decimal(28,2), segment string"


def _round1(x: float) -> float:
    """Round to one place, halves away from zero (as the library does)."""
    return float(D(str(float(x))).quantize(D("0.1"), rounding=ROUND_HALF_UP))


def _frame():
    return pd.DataFrame(SEGMENTS, columns=["customer_id", "recency_days", "frequency", "monetary", "segment"])


def test_summary_counts_and_champions(spark):
    segments = spark.createDataFrame(SEGMENTS, SCHEMA)
    pdf = _frame()
    summary = {r.segment: r for r in segmentation.segment_summary(segments).collect()}
    for name, grp in pdf.groupby("segment", dropna=False):
        key = None if pd.isna(name) else name
        row = summary[key]
        assert row.customers == len(grp)
        assert row.avg_recency_days == _round1(grp.recency_days.mean())
        assert row.avg_monetary == _round1(float(sum(grp.monetary)) / len(grp))
    counts = [tuple(r) for r in segmentation.segment_counts(segments).collect()]
    assert counts[0] == ("At Risk", 4)
    assert segmentation.customers_in_segment(segments).first().customers == 2


def test_top_customers_per_segment_and_share(spark):
    segments = spark.createDataFrame(SEGMENTS, SCHEMA)
    top = segmentation.top_customers_per_segment(segments, n=2).collect()
    got = {(r.segment, r.rank): r.customer_id for r in top}
    assert got[("Loyal Mid-Value", 1)] == "C03"
    assert got[("Loyal Mid-Value", 2)] == "C04"
    assert got[("At Risk", 1)] == "C06"
    assert len(top) == 6
    share = {r.segment: r for r in segmentation.segment_share(segments).collect()}
    assert abs(sum(r.customer_share for r in share.values()) - 1.0) < 1e-12
    total = float(sum(m for _, _, _, m, s in SEGMENTS if s is not None))
    assert abs(share["Champions"].spend_share - 5500.50 / total) < 1e-12


def test_segments_by_region(spark):
    segments = spark.createDataFrame(SEGMENTS, SCHEMA)
    customers = spark.createDataFrame(
        [(c, "north" if i % 2 else "south") for i, (c, *_rest) in enumerate(SEGMENTS)], "customer_id string, region string"
    )
    got = {(r.region, r.segment): r.customers for r in segmentation.segment_sizes_by_region(segments, customers).collect()}
    assert sum(got.values()) == len(SEGMENTS)
    assert got[("south", "Champions")] == 1 and got[("north", "Champions")] == 1


def test_forecast_totals_and_window(spark):
    rows = [(date(2025, m, 1), 100.0 * m, "actual") for m in range(1, 7)] + [
        (date(2025, m, 1), 10.0 * m, "forecast") for m in range(7, 13)
    ]
    forecast = spark.createDataFrame(rows, "month date, revenue double, type string")
    totals = {r.type: r.revenue for r in jobs.forecast_summary(forecast).collect()}
    assert totals == {"actual": 2100.0, "forecast": 570.0}
    assert jobs.forecast_summary(forecast, ()).first().revenue == 2670.0
    window = jobs.forecast_window(forecast, 2).collect()
    assert len(window) == 8 and sorted(r.month for r in window if r.type == "forecast") == [date(2025, 7, 1), date(2025, 8, 1)]
