"""Incremental loads: batch upserts are order-free and restart-safe; the customer merge matches SQL."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from tests.compare import assert_same_rows
from tillroll import schemas
from tillroll.plans import incremental
from tillroll.plans import sql as reference_sql


def _line(order, product, received, net, source):
    # Made-up order lines for the test.
    return (
        order, date(2024, 1, 5), "CUST-1", "North", product, "Kitchen", Decimal("10.00"), 1, None,
        Decimal("10.00"), None, Decimal(net), source, datetime.fromisoformat(received),
    )


def test_batches_upsert_in_any_grouping_and_survive_a_repeat(spark, scratch):
    rows = [
        _line("O1", "Pan", "2024-01-06 10:00:00", "10.00", "a.csv"),
        _line("O1", "Pan", "2024-01-06 10:00:00", "10.00", "a.csv"),
        _line("O1", "Kettle", "2024-01-06 11:00:00", "20.00", "a.csv"),
        _line("O1", "Pan", "2024-02-01 09:00:00", "8.00", "b_resend.csv"),
        _line("O2", "Pan", "2024-01-07 09:00:00", "5.00", "c.csv"),
    ]
    lines = spark.createDataFrame(rows, schemas.ORDER_LINES)
    one_by_one = incremental.apply_batches(spark, lines, f"{scratch}/one", files_per_commit=1)
    all_at_once = incremental.apply_batches(spark, lines, f"{scratch}/all")
    expected = {("O1", "Pan", Decimal("8.00")), ("O1", "Kettle", Decimal("20.00")), ("O2", "Pan", Decimal("5.00"))}
    for table in (one_by_one, all_at_once):
        assert {(r.order_id, r.product_name, r.net_amount) for r in table.collect()} == expected
    again = incremental.apply_batches(spark, lines, f"{scratch}/one", files_per_commit=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, one_by_one.collect()))


def test_merge_order_line_batches_matches_latest_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    result = incremental.merge_order_line_batches(spark, root, f"{scratch}/store")
    assert_same_rows(result, root, reference_sql.load("merge_order_line_batches"))


def test_merge_customer_master_matches_sql(spark, data_dir, scratch):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        result = incremental.merge_customer_master(spark, root, f"{scratch}/{folder}")
        assert_same_rows(result, root, reference_sql.load("merge_customer_master"))


def test_changed_row_of_a_file_is_applied(spark, scratch):
    latest = _line("O1", "Pan", "2024-01-06 10:00:00", "10.00", "a.csv")
    for product in ("Kettle", "Spoon"):
        lines = spark.createDataFrame([_line("O1", product, "2024-01-05 10:00:00", "4.00", "a.csv"), latest], schemas.ORDER_LINES)
        stored = incremental.apply_batches(spark, lines, scratch)
    assert "Spoon" in {r.product_name for r in stored.collect()}


def test_replaced_tables_leave_nothing_behind(spark, data_dir, scratch):
    for folder in ("sf0.001", "odd"):
        for table in ("order_lines", "customer_master", "product_catalog"):
            rows = spark.read.parquet(os.path.join(data_dir, folder, f"{table}.parquet"))
            rows.write.mode("overwrite").parquet(f"{scratch}/{table}.parquet")
        merges = {name: getattr(incremental, name)(spark, scratch) for name in ("merge_order_line_batches", "merge_customer_master")}
        for name, result in merges.items():
            assert_same_rows(result, os.path.join(data_dir, folder), reference_sql.load(name))
