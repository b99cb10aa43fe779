"""Readers and writers.  Every read uses an explicit schema."""

from tillroll.sources.tables import (
    read_customer_master,
    read_order_lines,
    read_product_catalog,
    read_result_csv,
    read_sales_csv,
    read_star,
    table_path,
)
from tillroll.sources.sinks import write_csv, write_star, write_table

__all__ = [
    "read_customer_master",
    "read_order_lines",
    "read_product_catalog",
    "read_result_csv",
    "read_sales_csv",
    "read_star",
    "table_path",
    "write_csv",
    "write_star",
    "write_table",
]
