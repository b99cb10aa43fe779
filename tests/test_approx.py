"""Sketch-based metrics stay within their stated error of the exact reports."""

from __future__ import annotations

import os

from tillroll.plans import reports


def test_approx_kpis_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = reports.headline_kpis(spark, root).first()
    approx = reports.approx_headline_kpis(spark, root).first()
    assert approx.total_revenue == exact.total_revenue
    assert abs(approx.approx_orders - exact.total_orders) <= 0.02 * exact.total_orders
    assert abs(approx.approx_customers - exact.unique_customers) <= 0.02 * exact.unique_customers
    exact_aov = float(exact.total_revenue) / exact.total_orders
    assert abs(approx.approx_order_value - exact_aov) <= 0.02 * exact_aov


def test_approx_top_products_match_exact_revenue(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    top = reports.approx_top_products(spark, root).collect()
    assert len(top) == 10 and len({r.product_name for r in top}) == 10
    lines = reports._sales(spark, root)
    exact = {r.product_name: float(r.revenue) for r in lines.groupBy("product_name").agg({"net_amount": "sum"}).withColumnRenamed("sum(net_amount)", "revenue").collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    for r in top:
        assert abs(r.revenue - exact[r.product_name]) <= 0.01 * abs(exact[r.product_name])
    for name, rev in exact.items():
        if rev > tenth * 1.01:
            assert name in {r.product_name for r in top}
