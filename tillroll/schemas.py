"""Explicit schemas of every table tillroll reads or writes (Spark DDL strings).

Money is ``decimal(18,2)``; discounts are fractions (0.15 is 15%) even though
the column is called ``discount_pct``.  Ids are text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw order lines as delivered by the shop's exports: one row per delivered line,
# possibly repeated or re-sent with a later received_at.
ORDER_LINES = (
    "order_id string, order_date date, customer_id string, region string, "
    "product_name string, category string, unit_price decimal(18,2), quantity int, "
    "discount_pct decimal(5,2), gross_amount decimal(18,2), "
    "discount_amount decimal(18,2), net_amount decimal(18,2), "
    "source_file string, received_at timestamp"
)

# The twelve-column flat layout of a clean sales extract (no load metadata).
FLAT_LINES = (
    "order_id string, order_date date, customer_id string, region string, "
    "product_name string, category string, unit_price decimal(18,2), quantity int, "
    "discount_pct decimal(5,2), gross_amount decimal(18,2), "
    "discount_amount decimal(18,2), net_amount decimal(18,2)"
)

CUSTOMER_MASTER = (
    "customer_id string, customer_name string, email string, region string, acquired_date date"
)

PRODUCT_CATALOG = "product_name string, category string, unit_price decimal(18,2)"

# The four-table star built from current lines.
CUSTOMERS = "customer_id string, customer_name string, email string, region string, acquired_date date"
PRODUCTS = "product_id bigint, product_name string, category string, unit_price decimal(18,2)"
ORDERS = "order_id string, customer_id string, order_date date"
ORDER_ITEMS = (
    "order_id string, order_item_id bigint, product_id bigint, quantity int, "
    "discount_pct decimal(5,2), gross_amount decimal(18,2), "
    "discount_amount decimal(18,2), net_amount decimal(18,2)"
)

# Stored model outputs.
FORECAST = "month date, revenue double, type string"
SEGMENTS = (
    "customer_id string, recency_days int, frequency bigint, monetary decimal(28,2), segment string"
)

STAR_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)
