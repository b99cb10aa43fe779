"""Trailing-year KPIs and slices from stored daily totals against exact counts."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tests.compare import duck_rows
from tillroll.operators.daily_totals import slice_totals
from tillroll.plans import jobs

CURRENT = """
WITH cur AS (
    SELECT * REPLACE (lower(trim(region)) AS region, lower(trim(category)) AS category) FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
"""
TRAILING_YEAR = CURRENT + """,
months AS (SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS month FROM cur)
SELECT month::DATE, CASE grouping(region, category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region' WHEN 2 THEN 'category' ELSE 'total' END,
       region, category, sum(net_amount), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM months JOIN cur ON order_date >= month - INTERVAL 11 MONTH AND order_date < month + INTERVAL 1 MONTH
GROUP BY GROUPING SETS ((month), (month, region), (month, category), (month, region, category))
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trailing_year_and_slices(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.rolling_year_kpis(spark, root, scratch).collect()}
    expected = {r[:4]: r[4:] for r in duck_rows(root, TRAILING_YEAR)[1]}
    assert got.keys() == expected.keys()
    for key, (revenue, orders, customers) in expected.items():
        assert got[key][0] == revenue
        assert abs(got[key][1] - orders) <= 0.02 * orders and abs(got[key][2] - customers) <= 0.02 * customers

    daily = spark.read.parquet(f"{scratch}/daily_totals")
    row = slice_totals(daily, start=date(2023, 3, 5), end=date(2024, 2, 10), regions=["North", "west"]).first()
    condition = "WHERE order_date BETWEEN '2023-03-05' AND '2024-02-10' AND region IN ('north', 'west')"
    revenue, orders, customers = duck_rows(root, f"{CURRENT} SELECT sum(net_amount), count(DISTINCT order_id), count(DISTINCT customer_id) FROM cur {condition}")[1][0]
    assert row.revenue == revenue
    assert abs((row.approx_orders or 0) - orders) <= 0.02 * orders and abs((row.approx_customers or 0) - customers) <= 0.02 * customers
