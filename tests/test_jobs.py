"""Stored batch jobs: round trips, counts and reruns."""

from __future__ import annotations

import csv
import os

from tests.compare import assert_same_rows
from tillroll.plans import jobs, reports
from tillroll.plans import sql as reference_sql


def test_clean_csv_round_trip_keeps_every_current_line(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    written = jobs.write_clean_sales_csv(spark, root, scratch)
    expected = jobs.clean_sales_extract(reports._current(spark, root))
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty()
    dates = [r.order_date for r in written.select("order_date").collect()]
    assert dates == sorted(dates)
    in_files = []
    folder = f"{scratch}/sales"
    for name in sorted(n for n in os.listdir(folder) if n.endswith(".csv")):
        with open(os.path.join(folder, name), newline="", encoding="utf-8") as fh:
            rows = list(csv.reader(fh))
        assert rows[0][:2] == ["order_id", "order_date"]
        in_files += [r[1] for r in rows[1:]]
    assert in_files == sorted(in_files) and len(in_files) == len(dates)


def test_star_load_counts_and_rerun(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.load_sales_star(spark, root, scratch).collect()}
    again = {r.table_name: r.row_count for r in jobs.load_sales_star(spark, root, scratch).collect()}
    assert first == again
    profile = reports.sales_extract_profile(spark, root).first()
    assert first["order_items"] == profile.current_lines
    assert first["orders"] == profile.orders
    assert first["customers"] == profile.customers
    views = {r.view_name: r.row_count for r in jobs.register_star_views(spark, root, scratch).collect()}
    assert views == first
    assert spark.sql("SELECT COUNT(*) FROM order_items oi JOIN orders o USING (order_id)").first()[0] == first["order_items"]


def test_validation_writes_clean_and_quarantine(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    quarantine = jobs.validate_order_lines(spark, root, scratch)
    assert_same_rows(quarantine, root, reference_sql.load("validate_order_lines"))
    clean = spark.read.parquet(f"{scratch}/clean")
    bad_keys = quarantine.select("order_id", "product_name", "received_at").distinct()
    assert clean.join(bad_keys, ["order_id", "product_name", "received_at"]).isEmpty()


def test_run_all_outputs_counts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    counts = {r.output_name: r.row_count for r in jobs.run_all_outputs(spark, root, scratch).collect()}
    months = reports.monthly_revenue(spark, root).count()
    buyers = reports.sales_extract_profile(spark, root).first().customers
    assert counts["forecast"] == months + 6 == counts["bi_forecast"]
    assert counts["segments"] == buyers == counts["bi_segments"]
    rerun = {r.output_name: r.row_count for r in jobs.run_all_outputs(spark, root, scratch).collect()}
    assert rerun == counts
    bi = spark.read.option("header", True).csv(f"{scratch}/bi_forecast").first()
    assert len(bi.month) == 10 and bi.month[4] == "-"


def test_run_all_outputs_reads_the_order_lines_once(spark, data_dir, scratch, monkeypatch):
    from tillroll.plans import jobs

    read, reads = jobs.read_order_lines, []
    monkeypatch.setattr(jobs, "read_order_lines", lambda *args: reads.append(args) or read(*args))
    jobs.run_all_outputs(spark, f"{data_dir}/sf0.001", scratch)
    assert len(reads) == 1
