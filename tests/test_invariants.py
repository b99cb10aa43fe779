"""Invariants: breakdowns add up to the total, and results do not depend on partitioning."""

from __future__ import annotations

import os

from tillroll.plans import reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is not None, str(v)) for v in row))


def test_breakdowns_add_up_to_total_revenue(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    total = reports.headline_kpis(spark, root).first().total_revenue
    for report in (reports.revenue_by_region, reports.revenue_by_category, reports.monthly_revenue):
        assert sum(r.revenue for r in report(spark, root).collect()) == total
    matrix = reports.category_product_matrix(spark, root).collect()
    assert [r.revenue for r in matrix if r.level == "total"] == [total]
    assert sum(r.revenue for r in matrix if r.level == "category") == total


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    queries = (reports.headline_kpis, reports.kpis_by_region, reports.rfm_metrics, reports.product_dimension, reports.order_items_fact)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [_rows(q(spark, root)) for q in queries]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [_rows(q(spark, root)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
