"""The star loaded from a CSV file, its missing parents, product pairs and the BI extracts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tillroll import schemas
from tillroll.operators.baskets import product_pairs
from tillroll.plans import jobs, reports
from tillroll.plans import sql as reference_sql
from tillroll.sources import read_star, write_csv


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_reference_sql(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(jobs.load_star_from_csv(spark, root, f"{scratch}/star"), root, reference_sql.load("load_star_from_csv"))
    assert_same_rows(jobs.star_missing_parents(spark, root, f"{scratch}/checked"), root, reference_sql.load("star_missing_parents"))
    assert_same_rows(reports.products_bought_together(spark, root), root, reference_sql.load("products_bought_together"))


def test_texts_survive_the_file(spark, scratch):
    # Made-up names with everything that CSV treats specially.
    names = ["a,b", 'say "hi"', "two\nlines", "two\r\nlines", " spaces ", "", "é", "\\", '\\"', "#", '"', "'", "\t", "null"]
    amount = [Decimal("1.00")]
    rows = [(f"O{i}", date(2024, 1, 1), [None, "", f"C{i}"][i % 3], "", n, None, *amount, 1, None, *amount, None, *amount) for i, n in enumerate(names)]
    lines = spark.createDataFrame(rows, schemas.FLAT_LINES)
    write_csv(lines, f"{scratch}/extract")
    counts = {r.table_name: r.row_count for r in jobs.load_star_csv(spark, f"{scratch}/extract", f"{scratch}/star").collect()}
    assert counts["order_items"] == counts["products"] == len(names)
    stored = read_star(spark, f"{scratch}/star")
    assert {r.product_name for r in stored.products.collect()} == set(names)
    assert {r.order_id: r.customer_id for r in stored.orders.collect()} == {r[0]: r[2] for r in rows}


def test_pairs_of_a_very_large_order(spark):
    orders = {"big": [f"p{i:03}" for i in range(130)], "two": ["p001", "p002"], "one": ["p001"], "three": ["p002", "p001", "x"]}
    lines = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id string, product_name string")
    got = {(r.product_a, r.product_b): (r.orders, r.lift) for r in product_pairs(lines, large_order=50).collect()}
    shared = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    holding = Counter(p for products in orders.values() for p in products)
    assert got == {(a, b): (n, n * 4 / (holding[a] * holding[b])) for (a, b), n in shared.items()}


def test_extracts_hold_the_stored_rows(spark, data_dir, scratch):
    rows = jobs.export_bi_extracts(spark, os.path.join(data_dir, "sf0.001"), scratch)
    assert rows.columns == ["extract", "month", "revenue", "type", "customer_id", "recency_days", "frequency", "monetary", "segment"]
    got = {tuple(r) for r in rows.collect()}
    forecast = jobs.read_result_csv(spark, f"{scratch}/forecast", "forecast").collect()
    segments = jobs.read_result_csv(spark, f"{scratch}/segments", "segments").collect()
    assert got == {("bi_forecast", str(r.month), r.revenue, r.type, *[None] * 5) for r in forecast} | {("bi_segments", None, None, None, *r) for r in segments}


def test_stream_sees_a_replaced_table(spark, data_dir, scratch):
    from tillroll.streaming import order_state, order_stream

    lines = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet").limit(40).toPandas()
    for name in ("customer_master", "product_catalog"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for rows in (1, 40):
        spark.createDataFrame(lines[:rows], schemas.ORDER_LINES).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/order_lines.parquet")
        wanted = reports._current(spark, scratch)
        assert order_stream.stream_ingest_order_lines(spark, scratch).count() == wanted.count()
        assert order_state.stream_headline_kpis(spark, scratch).first()["total_orders"] == wanted.select("order_id").distinct().count()
        assert order_stream.stream_late_lines_by_month(spark, scratch).groupBy().sum("rows_received").first()[0] == rows


def test_order_items_take_product_ids_from_the_stored_products(spark, data_dir, scratch, monkeypatch):
    from tillroll.operators import star

    used, build = [], star.build_order_items
    monkeypatch.setattr(star, "build_order_items", lambda lines, products: used.append(products) or build(lines, products))
    jobs.load_sales_star(spark, f"{data_dir}/sf0.001", f"{scratch}/star")
    assert f"{scratch}/star/products/" in used[-1].inputFiles()[0]
