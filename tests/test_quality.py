"""Quality operators on rows built by the tests, including planted faults."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from tillroll import schemas
from tillroll.operators import quality, star
from tillroll.operators.current import current_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def test_price_lines_rounds_half_cent_away_from_zero(spark):
    # Made-up lines: a half-cent discount tie and a returned line.
    rows = [
        ("O1", date(2024, 1, 5), "C1", "North", "Rake", "Garden", D("10.10"), 1, D("0.05"), None, None, None, "a.csv", datetime(2024, 1, 6)),
        ("O2", date(2024, 1, 5), "C1", "North", "Rake", "Garden", D("10.10"), -1, D("0.05"), None, None, None, "a.csv", datetime(2024, 1, 6)),
        ("O3", date(2024, 1, 5), "C1", "North", "Pan", "Kitchen", D("30.00"), 2, None, None, None, None, "a.csv", datetime(2024, 1, 6)),
    ]
    priced = {r.order_id: (r.gross_amount, r.discount_amount, r.net_amount) for r in quality.price_lines(_lines(spark, rows)).collect()}
    assert priced == {
        "O1": (D("10.10"), D("0.51"), D("9.59")),
        "O2": (D("-10.10"), D("-0.51"), D("-9.59")),
        "O3": (D("60.00"), D("0.00"), D("60.00")),
    }


def test_star_orphans_finds_planted_faults(spark):
    rows = [
        ("O1", date(2024, 1, 5), "C1", "North", "Pan", "Kitchen", D("30.00"), 1, D("0.00"), D("30.00"), D("0.00"), D("30.00"), "a.csv", datetime(2024, 1, 6)),
        ("O2", date(2024, 1, 6), "C2", "South", "Hose", "Garden", D("40.00"), 1, D("0.00"), D("40.00"), D("0.00"), D("40.00"), "a.csv", datetime(2024, 1, 7)),
    ]
    built = star.build_star(current_lines(_lines(spark, rows)))
    customers = built.customers.where("customer_id = 'C1'")
    products = built.products.where("product_name = 'Pan'")
    orders = built.orders.where("order_id = 'O1'")
    found = {(r.relationship, r.key, r.rows) for r in quality.star_orphans(customers, products, orders, built.order_items).collect()}
    hose_id = str(built.products.where("product_name = 'Hose'").first().product_id)
    assert found == {
        ("order_items.order_id -> orders", "O2", 1),
        ("order_items.product_id -> products", hose_id, 1),
    }
    assert quality.star_orphans(built.customers, built.products, built.orders, built.order_items).isEmpty()


def test_constraint_report_counts_planted_faults(spark):
    def row(order, day, customer, region, product, category, net, received):
        # Made-up lines with planted faults for the test.
        return (order, day, customer, region, product, category, D("10.00"), 1, None, D("10.00"), None, D(net), "f.csv", received)

    rows = [
        row("O1", date(2024, 1, 5), "C1", "North", "Pan", "Kitchen", "10.00", datetime(2024, 1, 6)),
        row("O1", date(2024, 1, 5), "C1", "North", "Pan", "Kitchen", "10.00", datetime(2024, 1, 6)),
        row("O1", date(2024, 1, 6), "C2", "North", "Hose", "garden ", "10.00", datetime(2024, 1, 7)),
        row("O2", date(2024, 1, 7), None, "South", "Hose", "Garden", "9.00", datetime(2024, 1, 8)),
        row("O3", date(2024, 1, 8), "C3", None, "Rake", "Garden", "10.00", datetime(2024, 1, 9)),
        row("O4", date(2024, 1, 9), "C4", "West", "Pan", "Tools", "10.00", datetime(2024, 1, 10)),
    ]
    lines = _lines(spark, rows)
    report = {(r.table_name, r.rule): r.violations for r in quality.star_constraint_report(lines, current_lines(lines)).collect()}
    assert report == {
        ("order_items", "repeated_line"): 1,
        ("order_items", "amount_mismatch"): 1,
        ("orders", "null_customer"): 1,
        ("orders", "conflicting_header"): 1,
        ("customers", "null_region"): 1,
        ("products", "conflicting_category"): 1,
    }


def test_slice_filter_edge_cases(spark):
    from tillroll.operators import filters

    rows = [
        ("O1", date(2024, 1, 5), "C1", " Central", "Pan", "Kitchen", D("10.00"), 1, D("0.00"), D("10.00"), D("0.00"), D("10.00"), "f.csv", datetime(2024, 1, 6)),
        ("O2", date(2024, 1, 6), "C1", None, "Pan", "Kitchen", D("10.00"), 1, D("0.00"), D("10.00"), D("0.00"), D("10.00"), "f.csv", datetime(2024, 1, 7)),
        ("O3", date(2024, 2, 1), "C2", "PACIFIC", "Hose", None, D("10.00"), 1, D("0.00"), D("10.00"), D("0.00"), D("10.00"), "f.csv", datetime(2024, 2, 2)),
    ]
    lines = _lines(spark, rows)

    def kept(**slice_args):
        return sorted(r.order_id for r in filters.filter_sales(lines, **slice_args).collect())

    assert kept() == ["O1", "O2", "O3"]
    assert kept(regions=["central"]) == ["O1"]
    assert kept(regions=["CENTRAL ", "pacific"]) == ["O1", "O3"]
    assert kept(regions=[]) == []
    assert kept(categories=["kitchen"]) == ["O1", "O2"]
    assert kept(start="2024-01-06", end="2024-02-01") == ["O2", "O3"]
