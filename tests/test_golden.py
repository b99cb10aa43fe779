"""A hand-checked eight-line fixture: gaps, ties, a leap day and a half-cent tie."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tillroll import schemas
from tillroll.operators import filters, metrics, star, timeseries
from tillroll.operators.current import current_lines, normalized_lines

# Made-up order lines for the test: (order, date, customer, region, product, category,
# price, quantity, discount, gross, discount amount, net).
GOLDEN = [
    ("O1", "2024-01-05", "C3", "North", "Kettle", "Kitchen", "20.00", 2, "0.00", "40.00", "0.00", "40.00"),
    ("O1", "2024-01-05", "C3", "North", "Rake", "Garden", "10.10", 1, "0.05", "10.10", "0.51", "9.59"),
    ("O2", "2024-01-31", "C1", "South", "Pan", "Kitchen", "30.00", 1, "0.10", "30.00", "3.00", "27.00"),
    ("O3", "2024-02-01", "C2", "North", "Hose", "Garden", "40.00", 2, "0.20", "80.00", "16.00", "64.00"),
    ("O4", "2024-02-29", "C3", "North", "Pan", "Kitchen", "30.00", 1, "0.00", "30.00", "0.00", "30.00"),
    ("O5", "2024-04-10", "C1", "South", "Kettle", "Kitchen", "20.00", 3, "0.15", "60.00", "9.00", "51.00"),
    ("O5", "2024-04-10", "C1", "South", "Hose", "Garden", "40.00", 1, "0.00", "40.00", "0.00", "40.00"),
    ("O6", "2024-04-30", "C4", "West", "Pan", "Kitchen", "30.00", 2, "0.00", "60.00", "0.00", "60.00"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (o, date.fromisoformat(d), c, r, p, cat, D(pr), q, D(dp), D(g), D(da), D(n), "sales.csv", datetime(2024, 5, 1))
        for o, d, c, r, p, cat, pr, q, dp, g, da, n in GOLDEN
    ]
    return normalized_lines(current_lines(spark.createDataFrame(rows, schemas.ORDER_LINES)))


def test_headline_and_slices(lines):
    assert tuple(metrics.headline_kpis(lines).first()) == (D("321.59"), 6, D("53.60"), 4)
    garden = filters.filter_sales(lines, "2024-02-01", "2024-04-10", categories=["Garden"])
    assert tuple(metrics.headline_kpis(garden).first()) == (D("104.00"), 2, D("52.00"), 2)
    empty = filters.filter_sales(lines, regions=[])
    assert tuple(metrics.headline_kpis(empty).first()) == (None, 0, None, 0)


def test_breakdowns(lines):
    assert [tuple(r) for r in metrics.revenue_by_region(lines).collect()] == [
        ("north", D("143.59"), 3), ("south", D("118.00"), 2), ("west", D("60.00"), 1)
    ]
    assert [tuple(r) for r in metrics.revenue_by_category(lines).collect()] == [
        ("kitchen", D("208.00"), 9), ("garden", D("113.59"), 4)
    ]
    assert [tuple(r) for r in metrics.discount_summary(lines, "category").collect()] == [
        ("garden", D("8.33"), D("16.51"), D("130.10"), D("113.59")),
        ("kitchen", D("5.00"), D("12.00"), D("220.00"), D("208.00")),
    ]
    rates = {r.category: round(r.discount_rate, 6) for r in metrics.discount_rate(lines, ["category"]).collect()}
    assert rates == {"garden": 0.126902, "kitchen": 0.054545}
    assert [tuple(r) for r in metrics.top_products(lines, 2).collect()] == [
        (1, "Pan", "kitchen", D("117.00"), 4), (2, "Hose", "garden", D("104.00"), 3)
    ]


def test_months_and_growth(lines):
    monthly = [tuple(r) for r in timeseries.monthly_revenue(lines).orderBy("month").collect()]
    assert monthly == [(date(2024, 1, 1), D("76.59")), (date(2024, 2, 1), D("94.00")), (date(2024, 4, 1), D("151.00"))]
    dense = [tuple(r) for r in timeseries.monthly_revenue_dense(lines).orderBy("month").collect()]
    assert dense[2] == (date(2024, 3, 1), D("0.00")) and len(dense) == 4
    growth = [tuple(r) for r in timeseries.mom_growth(lines).orderBy("month").collect()]
    assert [g[2] for g in growth] == [None, D("22.73"), D("60.64")]
    calendar = [r.mom_growth for r in timeseries.mom_growth_calendar(lines).orderBy("month").collect()]
    assert calendar[0] is None and round(calendar[1], 6) == 0.227314 and calendar[2] == -1.0 and calendar[3] is None


def test_rfm_and_star(lines):
    rfm = [tuple(r) for r in metrics.rfm_metrics(lines).collect()]
    assert rfm == [("C1", 20, 2, D("118.00")), ("C3", 61, 2, D("79.59")), ("C2", 89, 1, D("64.00")), ("C4", 0, 1, D("60.00"))]
    built = star.build_star(lines)
    counts = [built.customers.count(), built.products.count(), built.orders.count(), built.order_items.count()]
    assert counts == [4, 4, 6, 8]
    acquired = {r.customer_id: r.acquired_date for r in built.customers.collect()}
    assert acquired == {
        "C1": date(2024, 1, 31), "C2": date(2024, 2, 1), "C3": date(2024, 1, 5), "C4": date(2024, 4, 30)
    }
    readiness = timeseries.series_readiness(lines, {"all": []}).first()
    assert (readiness.months, readiness.missing_months, readiness.usable) == (3, 1, False)
