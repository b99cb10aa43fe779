"""Segments at each month's end against a plain Python version of the stored model."""

from __future__ import annotations

import math
import os
import shutil
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tillroll.operators.current import current_lines
from tillroll.operators.metrics import rfm_metrics
from tillroll.operators.segment_history import customer_months, latest_rfm, segment_history
from tillroll.plans import jobs
from tillroll.sources import read_order_lines


def _place(model, recency, frequency, monetary):
    """Distance to each segment's centre, nearest first."""
    raw = {"recency": recency, "log_frequency": math.log1p(frequency), "log_monetary": math.log1p(float(monetary))}
    scaled = {n: (v - model[0][f"{n}_mean"]) / model[0][f"{n}_deviation"] for n, v in raw.items()}
    return sorted((sum((scaled[n] - m[f"{n}_centre"]) ** 2 for n in raw), m["segment"]) for m in model)


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("history"))
    return root, out, jobs.segment_history_by_month(spark, root, out).collect()


def test_history_equals_brute_force(spark, stored):
    root, out, rows = stored
    model = spark.read.parquet(f"{out}/model").collect()
    lines = current_lines(read_order_lines(spark, root)).select("order_id", "customer_id", "order_date", "net_amount").collect()
    got = {(r.month, r.customer_id): r for r in rows}
    assert len(got) == len(rows)
    months = sorted({r.month for r in rows})
    assert len(months) == (months[-1].year - months[0].year) * 12 + months[-1].month - months[0].month + 1
    expected = 0
    for month in months:
        after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        known = [r for r in lines if r.order_date < after]
        latest, buyers = max(r.order_date for r in known), defaultdict(list)
        for r in known:
            buyers[r.customer_id].append(r)
        for customer, bought in buyers.items():
            if customer is None:
                continue
            expected += 1
            row = got[month, customer]
            spend = sum((r.net_amount for r in bought), Decimal(0))
            state = ((latest - max(r.order_date for r in bought)).days, len({r.order_id for r in bought}), spend)
            assert (row.recency_days, row.frequency, row.monetary) == state
            if spend <= 0:
                assert row.segment is None
                continue
            near = _place(model, *state)
            assert row.segment in [name for distance, name in near if distance - near[0][0] < 1e-9]
    assert expected == len(rows)


def test_last_month_has_todays_segments(spark, stored):
    root, _, rows = stored
    last = max(r.month for r in rows)
    today = {r.customer_id: r.segment for r in jobs._stored_segments(spark, root).collect()}
    assert {r.customer_id: r.segment for r in rows if r.month == last} == today


def test_previous_segments_and_moves(spark, stored):
    _, out, rows = stored
    by_key = {(r.month, r.customer_id): r.segment for r in rows}
    before = lambda m: date(m.year - (m.month == 1), (m.month - 2) % 12 + 1, 1)
    assert all(r.previous_segment == by_key.get((before(r.month), r.customer_id)) for r in rows)
    moves = Counter((r.month, r.previous_segment, r.segment) for r in rows if r.previous_segment and r.segment and r.previous_segment != r.segment)
    assert {(m.month, m.previous_segment, m.segment): m.customers for m in spark.read.parquet(f"{out}/moves").collect()} == moves


def test_order_over_two_months_and_empty_months(spark):
    lines = [("o1", "a", date(2024, 1, 30), Decimal(5)), ("o1", "a", date(2024, 2, 2), Decimal(6)), ("o2", None, date(2024, 5, 3), Decimal(1)), ("o3", "b", date(2024, 5, 1), Decimal(-2))]
    months = customer_months(spark.createDataFrame(lines, "order_id string, customer_id string, order_date date, net_amount decimal(18,2)"))
    names = ["recency", "log_frequency", "log_monetary"]
    model = spark.range(1).selectExpr("'Only' AS segment", *[f"{v}D AS {n}_{k}" for n in names for k, v in (("mean", 0), ("deviation", 1), ("centre", 0))])
    rows = sorted(tuple(r) for r in segment_history(months, model).select("customer_id", "month", "recency_days", "frequency", "segment").collect())
    assert rows == [
        ("a", date(2024, 1, 1), 0, 1, "Only"),
        ("a", date(2024, 2, 1), 0, 1, "Only"),
        ("a", date(2024, 3, 1), 0, 1, "Only"),
        ("a", date(2024, 4, 1), 0, 1, "Only"),
        ("a", date(2024, 5, 1), 91, 1, "Only"),
        ("b", date(2024, 5, 1), 2, 1, None),
    ]


def test_order_lines_are_read_once(spark, data_dir, scratch, monkeypatch):
    for table in ("order_lines", "customer_master", "product_catalog"):
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", scratch)
    read = []
    monkeypatch.setattr(jobs, "read_order_lines", lambda *args: read.append(args) or read_order_lines(*args))
    jobs.segment_history_by_month(spark, scratch, f"{scratch}/out")
    assert len(read) == 1
    figures = ("customer_id", "recency_days", "frequency", "monetary")
    months, lines = spark.read.parquet(f"{scratch}/out/customer_months"), current_lines(read_order_lines(spark, scratch))
    assert sorted(latest_rfm(months).select(*figures).collect()) == sorted(rfm_metrics(lines).select(*figures).collect())
