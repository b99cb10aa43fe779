"""Current order lines: one row per (order_id, product_name), the latest received.

The exports repeat rows and re-send lines (sometimes with corrected amounts) days
later.  The natural line key is ``(order_id, product_name)``; the row with the
latest ``received_at`` is the current version.  Rows alike in the key and
``received_at`` are exact copies, so which of them survives does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import norm_text, zero_if_null

LINE_KEY = ("order_id", "product_name")


def current_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest version of every line.

    The lines are hash-partitioned on ``order_id`` alone before the
    de-duplication window.  That one shuffle also satisfies every later
    grouping that contains ``order_id`` (distinct orders, order headers, order
    items), so those steps run without another exchange.  An order holds a
    product at most once, so a partition key of ``order_id`` is bounded by the
    catalog size per order and cannot become a hot key.  Only the columns a
    caller goes on to use are shuffled: Catalyst prunes the rest below the
    window.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col("received_at").desc())
    return (
        lines.repartition("order_id")
        .withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def normalized_lines(current: DataFrame) -> DataFrame:
    """Current lines ready for reporting.

    ``region`` and ``category`` are trimmed and lower-cased (null stays null),
    and a null ``discount_pct`` / ``discount_amount`` becomes 0, the schema
    default, so net equals gross on such lines.
    """
    return current.withColumns(
        {
            "region": norm_text("region"),
            "category": norm_text("category"),
            "discount_pct": zero_if_null("discount_pct", "decimal(5,2)"),
            "discount_amount": zero_if_null("discount_amount", "decimal(18,2)"),
        }
    )


def sales_lines(lines: DataFrame) -> DataFrame:
    """Raw order lines to normalised current lines (the input of every report)."""
    return normalized_lines(current_lines(lines))
