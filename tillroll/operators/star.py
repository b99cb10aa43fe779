"""The four-table star built from current lines, the joined sales fact and a date table.

Which row a dimension keeps is fixed by an explicit ordering key (never "the
first row Spark happens to see"): ``min_by`` over a struct of the ordering
columns, which also aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import norm_text, zero_if_null
from tillroll.sources.tables import Star


def build_customers(current: DataFrame) -> DataFrame:
    """One row per non-null ``customer_id`` of current lines.

    ``region`` comes from the customer's earliest line by
    ``(order_date, order_id, product_name)``, normalised; ``customer_name`` is
    the id and ``email`` is null because lines carry neither;
    ``acquired_date`` is the customer's own earliest order date.
    """
    earliest = F.struct("order_date", "order_id", "product_name")
    return (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min_by(norm_text("region"), earliest).alias("region"),
            F.min("order_date").alias("acquired_date"),
        )
        .select(
            "customer_id",
            F.col("customer_id").alias("customer_name"),
            F.lit(None).cast("string").alias("email"),
            "region",
            "acquired_date",
        )
    )


def build_products(current: DataFrame) -> DataFrame:
    """One row per exact ``product_name`` with its first category and price and an id.

    Category (normalised) and unit price come from the product's earliest line
    by ``(order_date, order_id)``.  ``product_id`` numbers products 1, 2, 3, ...
    by first sale date, ties by name, with no gaps.  The numbering is
    distributed: a row number within each first-sale date plus the number of
    products first sold on earlier dates (a running sum over the per-date
    counts, one row per calendar day).
    """
    earliest = F.struct("order_date", "order_id")
    firsts = current.groupBy("product_name").agg(
        F.min("order_date").alias("first_sold"),
        F.min_by(F.struct(norm_text("category").alias("category"), "unit_price"), earliest).alias("first"),
    )
    per_day = firsts.groupBy("first_sold").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_day.select(
        "first_sold",
        (
            F.sum("n").over(Window.orderBy("first_sold").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
        ).alias("offset"),
    )
    within_day = F.row_number().over(Window.partitionBy("first_sold").orderBy("product_name"))
    return (
        firsts.withColumn("pos", within_day)
        .join(offsets, "first_sold")
        .select(
            (F.col("offset") + F.col("pos")).cast("bigint").alias("product_id"),
            "product_name",
            F.col("first.category").alias("category"),
            F.col("first.unit_price").alias("unit_price"),
        )
    )


def build_orders(current: DataFrame) -> DataFrame:
    """One row per ``order_id``: earliest order date and the customer of its first line.

    The customer is that of the line with the earliest ``(order_date,
    product_name)`` and may be null.  Current lines are partitioned by
    ``order_id``, so this needs no shuffle.
    """
    return current.groupBy("order_id").agg(
        F.min_by("customer_id", F.struct("order_date", "product_name")).alias("customer_id"),
        F.min("order_date").alias("order_date"),
    )


def build_order_items(current: DataFrame, products: DataFrame) -> DataFrame:
    """Every current line with its product id and a line number within its order.

    ``order_item_id`` numbers an order's lines 1, 2, 3, ... by product name, so
    the line key is ``(order_id, order_item_id)`` and no global sort is needed.
    Amounts are copied, not recomputed; null discounts become 0 (the schema
    default).  The product lookup is a plain equi-join: adaptive execution
    broadcasts the product table when its measured size is under the broadcast
    threshold and falls back to a sort-merge join otherwise.
    """
    numbered = current.withColumn(
        "order_item_id", F.row_number().over(Window.partitionBy("order_id").orderBy("product_name")).cast("bigint")
    )
    return numbered.join(products.select("product_name", "product_id"), "product_name", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "quantity",
        zero_if_null("discount_pct", "decimal(5,2)").alias("discount_pct"),
        "gross_amount",
        zero_if_null("discount_amount", "decimal(18,2)").alias("discount_amount"),
        "net_amount",
    )


def build_star(current: DataFrame) -> Star:
    """All four tables from current lines (lazy; share one de-duplicated input)."""
    products = build_products(current)
    return Star(
        customers=build_customers(current),
        products=products,
        orders=build_orders(current),
        order_items=build_order_items(current, products),
    )


def without_null_fields(built: Star) -> Star:
    """The star as a database with NOT NULL rules would take it; a rejected row rejects no other.

    Customers need a region, products a category and orders a customer.
    """
    return built._replace(
        customers=built.customers.where("region is not null"),
        products=built.products.where("category is not null"),
        orders=built.orders.where("customer_id is not null"),
    )


def joined_items(stored: Star) -> DataFrame:
    """Every order item with the date and customer of its order and what the star knows of them and the product.

    Orders take their customer first, so that the items, of which there are more, are shuffled once.
    """
    orders = stored.orders.join(stored.customers.select("customer_id", "region", "acquired_date"), "customer_id", "left")
    return stored.order_items.join(orders, "order_id", "left").join(stored.products, "product_id", "left").select(
        "order_id",
        "order_item_id",
        "order_date",
        "customer_id",
        "region",
        "acquired_date",
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "quantity",
        "discount_pct",
        "gross_amount",
        "discount_amount",
        "net_amount",
    )


def sales_fact(current: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each current line with its order header, customer region and product category.

    ``order_date`` and ``customer_id`` are those of the order header (the
    earliest date and the customer of the first line, as in
    ``build_orders``).  They are computed with windows over ``order_id``,
    which current lines are already partitioned on, so the header costs no
    join and no shuffle.  ``region`` comes from the customer dimension (null
    for a null customer) and ``category`` from the product dimension; both
    are aggregated tables, and adaptive execution broadcasts them or splits
    the partition of a very large customer.  Every current line appears.
    """
    by_order = Window.partitionBy("order_id")
    lines = current.select(
        "order_id",
        F.min("order_date").over(by_order).alias("order_date"),
        F.min_by("customer_id", F.struct("order_date", "product_name")).over(by_order).alias("customer_id"),
        "product_name",
        "quantity",
        zero_if_null("discount_pct", "decimal(5,2)").alias("discount_pct"),
        "gross_amount",
        zero_if_null("discount_amount", "decimal(18,2)").alias("discount_amount"),
        "net_amount",
    )
    with_region = lines.join(customers.select("customer_id", "region"), "customer_id", "left")
    with_category = with_region.join(products.select("product_name", "category"), "product_name", "left")
    return with_category.select(
        "order_id",
        "order_date",
        "customer_id",
        "region",
        "product_name",
        "category",
        "quantity",
        "discount_pct",
        "gross_amount",
        "discount_amount",
        "net_amount",
    )


def calendar_dates(lines: DataFrame) -> DataFrame:
    """Every day of the whole calendar years the order dates span.

    Columns ``day, year, quarter, month_start``.  The size depends only on the
    number of years, not on the data volume.
    """
    span = lines.agg(F.year(F.min("order_date")).alias("y1"), F.year(F.max("order_date")).alias("y2"))
    days = span.select(
        F.explode(
            F.sequence(F.make_date("y1", F.lit(1), F.lit(1)), F.make_date("y2", F.lit(12), F.lit(31)), F.expr("INTERVAL 1 DAY"))
        ).alias("day")
    )
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.trunc("day", "month").alias("month_start"),
    )
