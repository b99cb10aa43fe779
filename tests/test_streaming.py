"""Streaming reports: any batching and a restart give the batch results."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tillroll import schemas
from tillroll.functions import utc_date
from tillroll.plans import sql as reference_sql
from tillroll.sources import read_order_lines
from tillroll.streaming import order_state, order_stream

STREAMS = {
    "quarantine": "validate_order_lines",
}


def _land(spark, root: str, landing: str, parts: int) -> list[str]:
    """Split the lines into ``parts`` arrival-ordered files, one folder each."""
    lines = read_order_lines(spark, root).withColumn("_day", utc_date("received_at"))
    days = sorted(r[0] for r in lines.select("_day").distinct().collect())
    cuts = [days[i * len(days) // parts] for i in range(parts)] + [None]
    folders = []
    for i in range(parts):
        part = lines.where(lines["_day"] >= cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(lines["_day"] < cuts[i + 1])
        folder = f"{landing}/part-{i:02d}"
        part.drop("_day").orderBy("received_at").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, "sf0.001")
    landing = str(tmp_path_factory.mktemp("landing"))
    return root, _land(spark, root, landing, 4)


def _stream(spark, folders):
    files = [os.path.join(f, n) for f in folders for n in sorted(os.listdir(f)) if n.endswith(".parquet")]
    staged = os.path.dirname(folders[0]) + "/arrivals"
    os.makedirs(staged, exist_ok=True)
    for i, f in enumerate(files):
        target = f"{staged}/{i:04d}.parquet"
        if not os.path.exists(target):
            os.link(f, target)
    return order_stream.read_order_line_stream(spark, staged, max_files_per_trigger=1)


def test_stream_in_batches_with_restart_matches_batch_results(spark, landed, scratch):
    root, folders = landed
    base = f"{scratch}/reports"
    first, states = order_stream.stream_reports(spark, _stream(spark, folders[:2]), base, list(STREAMS))
    sink, states = order_stream.stream_reports(spark, _stream(spark, folders), base, list(STREAMS))
    assert sink.lines.ledger().count() == 4
    for state, sql_name in STREAMS.items():
        assert_same_rows(states[state].current(), root, reference_sql.load(sql_name))
    assert_same_rows(sink.lines.current(), root, reference_sql.load("merge_order_line_batches"))


def test_replayed_batch_is_applied_once(spark, landed, scratch):
    root, folders = landed
    base = f"{scratch}/replay"
    states = {"quarantine": order_stream.REPORTS["quarantine"](spark, base)}
    sink = order_stream.OrderLineStreamSink(spark, base, states, keep_raw=True)
    batch = spark.read.schema(schemas.ORDER_LINES).parquet(folders[0])
    sink(batch, 0)
    sink(batch, 0)
    assert sink.lines.ledger().count() == 1
    assert states["quarantine"].table.ledger().count() == 1


def test_arrival_monitor_in_batches_with_restart(spark, landed, scratch):
    root, folders = landed
    base = f"{scratch}/arrivals"
    order_stream.run_arrival_monitor(spark, _stream(spark, folders[:3]), base)
    result = order_stream.run_arrival_monitor(spark, _stream(spark, folders), base)
    assert_same_rows(result, root, reference_sql.load("stream_late_lines_by_month"))


@pytest.mark.parametrize("first_run", [1, 3])
def test_file_monitor_in_batches_with_restart(spark, landed, scratch, first_run):
    root, folders = landed
    order_stream.run_file_monitor(spark, _stream(spark, folders[:first_run]), scratch)
    result = order_stream.run_file_monitor(spark, _stream(spark, folders), scratch)
    assert_same_rows(result, root, reference_sql.load("stream_arrivals_by_file"))


def test_resend_in_a_later_file_changes_the_earlier_one(spark, tmp_path):
    from datetime import date, datetime
    from decimal import Decimal as D

    # Made-up versions of one order line for the test, the latest of which arrives between the others.
    landing, results = str(tmp_path / "landing"), []
    for file, day in (("a.csv", 6), ("c.csv", 9), ("b.csv", 8)):
        row = ("O1", date(2024, 1, 5), "C1", "North", "Pan", "Kitchen", D("10.00"), 1, None, D("10.00"), None, D("10.00"), file, datetime(2024, 1, day))
        spark.createDataFrame([row], schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        stream = order_stream.read_order_line_stream(spark, landing)
        results.append(sorted(tuple(r) for r in order_stream.run_file_monitor(spark, stream, str(tmp_path / "base")).collect()))
    assert results[0] == [("a.csv", 1, 0, 1.0, 1)]
    assert results[1] == [("a.csv", 1, 1, 1.0, 1), ("c.csv", 1, 0, 4.0, 4)]
    assert results[2] == [("a.csv", 1, 1, 1.0, 1), ("b.csv", 1, 1, 3.0, 3), ("c.csv", 1, 0, 4.0, 4)]


@pytest.mark.parametrize("arrivals", [["Jan", "Feb"], ["Feb", "Jan"], ["both"], ["both", "Jan"]])
def test_resent_row_counts_in_its_own_month_in_any_order(spark, tmp_path, arrivals):
    from datetime import date, datetime
    from decimal import Decimal as D

    def line(day, received):
        # Made-up versions of one order line for the test; the second one changes the order date.
        return ("O1", day, "C1", "North", "Pan", "Kitchen", D("10.00"), 1, None, D("10.00"), None, D("10.00"), "f.csv", received)

    first, second = line(date(2024, 1, 5), datetime(2024, 1, 6)), line(date(2024, 2, 5), datetime(2024, 2, 9))
    rows = {"Jan": [first], "Feb": [second], "both": [second, first, first]}
    landing = str(tmp_path / "landing")
    for name in arrivals:
        spark.createDataFrame(rows[name], schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        stream = order_stream.read_order_line_stream(spark, landing)
        result = order_stream.run_arrival_monitor(spark, stream, str(tmp_path / "base"))
    assert sorted(tuple(r) for r in result.collect()) == [(date(2024, 1, 1), 1, 0, 0, 1), (date(2024, 2, 1), 1, 1, 1, 4)]


def test_latest_order_date_moves_back_when_its_line_moves_away(spark, scratch):
    from datetime import date, datetime
    from decimal import Decimal as D

    def line(order, customer, day, received, net):
        # Made-up order lines for the test.
        return (order, day, customer, "North", "Pan", "Kitchen", D("10.00"), 1, None, D("10.00"), None, D(net), "f.csv", received)

    sink = order_state.RunningTotalsSink(spark, f"{scratch}/moves")
    first = [line("O1", "C1", date(2024, 1, 5), datetime(2024, 1, 6), "10.00"), line("O2", "C1", date(2024, 2, 10), datetime(2024, 2, 11), "20.00")]
    resend = [line("O2", "C2", date(2024, 2, 10), datetime(2024, 3, 1), "25.00")]
    sink(spark.createDataFrame(first, schemas.ORDER_LINES), 0)
    sink(spark.createDataFrame(resend, schemas.ORDER_LINES), 1)
    sink(spark.createDataFrame(resend, schemas.ORDER_LINES), 2)
    rfm = {r.customer_id: tuple(r)[1:] for r in order_state.rfm_totals(sink).collect()}
    assert rfm == {
        "C1": (date(2024, 1, 5), 36, 1, D("10.00")),
        "C2": (date(2024, 2, 10), 0, 1, D("25.00")),
    }
    kpis = tuple(order_state.headline_totals(sink).first())
    assert kpis == (D("35.00"), 2, D("17.50"), 2)


def _line(order, product, region, day, received, net, customer="C1"):
    from datetime import datetime
    from decimal import Decimal as D

    # Made-up order lines for the tests.
    return (order, day, customer, region, product, "Kitchen", D(net), 1, None, D(net), None, D(net), "f.csv", datetime(2024, 3, received))


def test_order_counts_once_in_each_group_of_its_lines(spark):
    from datetime import date

    lines = [
        _line("O1", "Pan", "North", date(2024, 1, 5), 1, "10.00"),
        _line("O1", "Pot", "North ", date(2024, 1, 5), 1, "20.00"),
        _line("O1", "Lid", "South", date(2024, 2, 5), 1, "5.00"),
        _line("O1", "Cup", None, date(2024, 2, 5), 1, "1.00", None),
        _line("O2", "Cup", None, date(2024, 2, 6), 1, "1.00", None),
    ]
    batch = spark.createDataFrame(lines, schemas.ORDER_LINES)
    moved = spark.createDataFrame([_line("O1", "Lid", "North", date(2024, 1, 5), 2, "6.00")], schemas.ORDER_LINES)

    def found(changes):
        return {(r.dimension, r.grp): (float(r.revenue), r.lines, r.orders) for r in changes.collect() if "day" not in r.dimension}

    assert found(order_state.batch_changes(None, batch)) == {
        ("all", None): (37.0, 5, 2),
        ("region", "north"): (30.0, 2, 1),
        ("region", "south"): (5.0, 1, 1),
        ("region", None): (2.0, 2, 2),
        ("month", "2024-01-01"): (30.0, 2, 1),
        ("month", "2024-02-01"): (7.0, 3, 2),
        ("customer", "C1"): (35.0, 3, 1),
    }
    assert found(order_state.batch_changes(batch, moved)) == {
        ("all", None): (1.0, 0, 0),
        ("region", "north"): (6.0, 1, 0),
        ("region", "south"): (-5.0, -1, -1),
        ("region", None): (0.0, 0, 0),
        ("month", "2024-01-01"): (6.0, 1, 0),
        ("month", "2024-02-01"): (-5.0, -1, 0),
        ("customer", "C1"): (1.0, 0, 0),
    }


def test_first_batch_shuffles_its_lines_once(spark, landed):
    batch = read_order_lines(spark, landed[0])
    plan = order_state.batch_changes(None, batch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines by order, then the sums by group
    assert "Join" not in plan


@pytest.mark.parametrize("has_earlier", [False, True])
def test_latest_order_dates_that_move_forward_need_no_order_lines(spark, landed, has_earlier):
    from datetime import date

    lines = read_order_lines(spark, landed[0])
    changes = spark.createDataFrame(
        [("customer_day", "C1|2024-02-01", 1)], "dimension string, grp string, lines bigint"
    )
    stored = spark.createDataFrame([("C1", date(2024, 1, 1), 2), ("C2", date(2024, 1, 3), 1)], order_state.LAST_ORDER_SCHEMA)
    moved = order_state.advance_last_orders(stored if has_earlier else None, changes, lines if has_earlier else None, lines)
    assert "parquet" not in moved._jdf.queryExecution().executedPlan().toString()
    others = {("C2", date(2024, 1, 3), 1)} if has_earlier else set()
    assert {tuple(r.asDict()[c] for c in ("customer_id", "last_order_date", "lines_at_last")) for r in moved.collect()} == {("C1", date(2024, 2, 1), 1)} | others


def test_batch_is_checked_in_one_shuffle_and_marks_what_it_touches(spark):
    from datetime import date

    day = date(2024, 1, 5)
    stored = spark.createDataFrame([_line("O1", "Pan", "North", day, 1, "10.00"), _line("O2", "Pot", None, day, 1, "5.00")], schemas.ORDER_LINES)
    resent = _line("O1", "Pan", "North", day, 2, "11.00")
    checked = order_stream.check_rows(stored, spark.createDataFrame([resent, resent], schemas.ORDER_LINES))
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    found = {(r.order_id, r.received_at.day): (r.broken, r.current, r.touched) for r in checked.collect()}
    assert found == {
        ("O1", 1): (["superseded"], False, True),
        ("O1", 2): ([], True, True),
        ("O2", 1): (["null_region"], True, False),
    }
