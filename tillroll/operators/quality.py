"""Data-quality checks: row validation with quarantine rules, star constraint
counts, orphan references, repricing, signup-to-first-order and extract profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import norm_text, utc_date
from tillroll.operators.current import LINE_KEY
from tillroll.operators.metrics import combine_single_rows
from tillroll.sources.tables import Star

# Validation rules, in report order: (rule name, description).
RULES = (
    ("null_customer", "customer_id is null"),
    ("null_region", "region is null"),
    ("null_category", "category is null"),
    ("gross_mismatch", "gross_amount differs from unit_price * quantity"),
    ("discount_mismatch", "discount_amount differs from gross_amount * discount_pct rounded to cents"),
    ("net_mismatch", "net_amount differs from gross_amount - discount_amount"),
    ("superseded", "a row for the same order and product was received later"),
)

ROW_ID = ("order_id", "product_name", "received_at")


def expected_discount(gross: Column, pct: Column) -> Column:
    """``gross * pct`` rounded half away from zero to cents (exact decimals)."""
    return F.round(gross * pct, 2).cast("decimal(18,2)")


def rule_checks(latest_received: Column) -> dict[str, Column]:
    """Boolean column per rule; ``latest_received`` is the key's latest ``received_at``."""
    gross, disc, pct = F.col("gross_amount"), F.col("discount_amount"), F.col("discount_pct")
    discount_ok = (disc.isNull() & pct.isNull()) | (
        disc.isNotNull() & pct.isNotNull() & (disc == expected_discount(gross, pct))
    )
    return {
        "null_customer": F.col("customer_id").isNull(),
        "null_region": F.col("region").isNull(),
        "null_category": F.col("category").isNull(),
        "gross_mismatch": F.coalesce(gross != F.col("unit_price") * F.col("quantity"), F.lit(True)),
        "discount_mismatch": ~discount_ok,
        "net_mismatch": F.coalesce(
            F.col("net_amount") != gross - F.coalesce(disc, F.lit(0).cast("decimal(18,2)")), F.lit(True)
        ),
        "superseded": F.col("received_at") < latest_received,
    }


def flag_rules(lines: DataFrame) -> DataFrame:
    """Distinct raw rows with an array ``broken`` of the rules each row breaks.

    Exact repeats (alike in order, product and ``received_at``) are reported
    once.  ``superseded`` compares with the latest ``received_at`` of the same
    line key.  One shuffle on ``order_id`` serves both the de-duplication and
    the window.
    """
    return flag_distinct_rows(lines.repartition("order_id").dropDuplicates(list(ROW_ID)))


def flag_distinct_rows(distinct_rows: DataFrame) -> DataFrame:
    """``flag_rules`` for rows without exact repeats; no shuffle if they are partitioned on ``order_id``."""
    latest = F.max("received_at").over(Window.partitionBy(*LINE_KEY))
    checks = rule_checks(F.col("_latest"))
    broken = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name, _ in RULES]), lambda r: r.isNotNull()
    )
    return (
        distinct_rows.withColumn("_latest", latest)
        .withColumn("broken", broken)
        .drop("_latest")
    )


def violations(flagged: DataFrame) -> DataFrame:
    """One row per violating raw row and rule: ``order_id, product_name, received_at, rule``."""
    return flagged.select(*ROW_ID, F.explode("broken").alias("rule"))


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Raw rows that break no rule, in the raw layout."""
    return flagged.where(F.size("broken") == 0).drop("broken")


def star_constraint_report(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Six ``(table_name, rule, violations)`` rows, zero counts included.

    ``lines`` are the raw rows, ``current`` the current lines (not normalised).
    """
    raw_count = lines.agg(F.count(F.lit(1)).alias("raw_rows"))
    net_bad = F.col("net_amount") != F.col("gross_amount") - F.coalesce(
        F.col("discount_amount"), F.lit(0).cast("decimal(18,2)")
    )
    per_order = current.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(net_bad).alias("bad_amounts"),
        F.max(F.col("customer_id").isNull().cast("int")).alias("has_null_customer"),
        (
            (F.min("order_date") != F.max("order_date"))
            | F.coalesce(F.min("customer_id") != F.max("customer_id"), F.lit(False))
        ).cast("int").alias("conflicting"),
    )
    order_totals = per_order.agg(
        F.sum("lines").alias("current_lines"),
        F.sum("bad_amounts").alias("amount_mismatch"),
        F.sum("has_null_customer").alias("null_customer"),
        F.sum("conflicting").alias("conflicting_header"),
    )
    per_customer = (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("region").alias("regions_seen"))
        .agg(F.count_if(F.col("regions_seen") == 0).alias("null_region"))
    )
    per_product = (
        current.groupBy("product_name")
        .agg(F.min(norm_text("category")).alias("low"), F.max(norm_text("category")).alias("high"))
        .agg(F.count_if(F.col("low") != F.col("high")).alias("conflicting_category"))
    )
    row = combine_single_rows(raw_count, order_totals, per_customer, per_product)
    entries = [
        ("order_items", "repeated_line", F.col("raw_rows") - F.coalesce(F.col("current_lines"), F.lit(0))),
        ("order_items", "amount_mismatch", F.col("amount_mismatch")),
        ("orders", "null_customer", F.col("null_customer")),
        ("orders", "conflicting_header", F.col("conflicting_header")),
        ("customers", "null_region", F.col("null_region")),
        ("products", "conflicting_category", F.col("conflicting_category")),
    ]
    stacked = F.array(
        *[
            F.struct(
                F.lit(t).alias("table_name"),
                F.lit(r).alias("rule"),
                F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"),
            )
            for t, r, v in entries
        ]
    )
    return row.select(F.inline(stacked))


def orphan_references(current: DataFrame, customer_master: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Customer ids and product names on current lines missing from the master data.

    Lines are reduced to one row per reference (lines, distinct orders) before
    the anti-join, so the join input is as small as the number of references
    and a customer with a large share of all lines adds one row, not millions.
    """
    parts = []
    for relationship, col, master, master_col in (
        ("customer", "customer_id", customer_master, "customer_id"),
        ("product", "product_name", product_catalog, "product_name"),
    ):
        per_ref = (
            current.where(F.col(col).isNotNull())
            .groupBy(col, "order_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy(col)
            .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders"))
        )
        known = master.select(F.col(master_col).alias(col))
        parts.append(
            per_ref.join(known, col, "left_anti").select(
                F.lit(relationship).alias("relationship"), F.col(col).alias("ref"), "lines", "orders"
            )
        )
    return parts[0].unionByName(parts[1])


def missing_parents(stored: Star) -> DataFrame:
    """Foreign keys of the star's child tables that their parent table lacks, with the rows that carry each.

    Child rows are counted per key first, so a key with many rows joins as one.
    A null key refers to nothing and is no orphan.
    """
    parts = []
    for relationship, child, parent in (
        ("orders.customer_id", stored.orders, stored.customers),
        ("order_items.order_id", stored.order_items, stored.orders),
        ("order_items.product_id", stored.order_items, stored.products),
    ):
        key = relationship.rpartition(".")[2]
        used = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("child_rows"))
        missing = used.join(parent.select(key), key, "left_anti")
        parts.append(missing.select(F.lit(relationship).alias("relationship"), F.col(key).cast("string").alias("ref"), "child_rows"))
    return reduce(DataFrame.unionByName, parts)


def reprice_lines(current: DataFrame) -> DataFrame:
    """Recompute gross, discount and net from price, quantity and discount; flag differences.

    All exact decimal arithmetic; a null discount counts as 0.
    """
    pct = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    gross = (F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)")
    priced = current.select(
        "order_id",
        "product_name",
        gross.alias("new_gross"),
        expected_discount(gross, pct).alias("new_discount"),
        F.col("gross_amount").alias("old_gross"),
        F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(18,2)")).alias("old_discount"),
        F.col("net_amount").alias("old_net"),
    ).withColumn("new_net", (F.col("new_gross") - F.col("new_discount")).cast("decimal(18,2)"))
    matches = (
        (F.col("old_gross") == F.col("new_gross"))
        & (F.col("old_discount") == F.col("new_discount"))
        & (F.col("old_net") == F.col("new_net"))
    )
    return priced.select(
        "order_id",
        "product_name",
        F.col("new_gross").alias("gross_amount"),
        F.col("new_discount").alias("discount_amount"),
        F.col("new_net").alias("net_amount"),
        F.coalesce(matches, F.lit(False)).alias("amounts_match"),
    )


def customer_first_orders(current: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Per master customer: signup date, first order date, days between, distinct orders."""
    per_customer = (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("first_date"))
        .groupBy("customer_id")
        .agg(F.min("first_date").alias("first_order_date"), F.count(F.lit(1)).alias("orders"))
    )
    return customer_master.select("customer_id", "acquired_date").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "acquired_date",
        "first_order_date",
        F.datediff("first_order_date", "acquired_date").alias("days_to_first_order"),
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
    )


def sales_extract_profile(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """One row: rows, current lines, date span, distinct customers and orders, late rows.

    A row is late when its UTC arrival date is more than ``late_after_days``
    after its order date.  Rows are shuffled once on ``order_id``; line and
    order counts come from in-partition groupings and the distinct customers
    from a partially aggregated distinct.
    """
    late = (F.datediff(utc_date("received_at"), F.col("order_date")) > late_after_days).cast("bigint")
    by_order = lines.repartition("order_id")
    per_line = by_order.groupBy("order_id", "product_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.sum(late).alias("late"),
    )
    per_order = per_line.groupBy("order_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("late").alias("late"),
    )
    totals = per_order.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("current_lines"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
    customers = (
        lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().agg(F.count(F.lit(1)).alias("customers"))
    )
    row = combine_single_rows(totals, customers)
    return row.select("row_count", "current_lines", "first_date", "last_date", "customers", "orders", "late_rows")


def price_lines(lines: DataFrame) -> DataFrame:
    """Fill ``gross_amount``, ``discount_amount`` and ``net_amount`` from price, quantity and discount.

    ``gross = unit_price * quantity``, ``discount = gross * discount_pct``
    rounded half away from zero to cents, ``net = gross - discount``; exact
    decimals, a null discount counts as 0.
    """
    pct = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    gross = (F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)")
    return (
        lines.withColumn("gross_amount", gross)
        .withColumn("discount_amount", expected_discount(F.col("gross_amount"), pct))
        .withColumn("net_amount", (F.col("gross_amount") - F.col("discount_amount")).cast("decimal(18,2)"))
    )


def star_orphans(customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Child keys of the star with no parent: ``(relationship, key, rows)``.

    Checks order items against orders and products, and orders against
    customers (a null customer is not an orphan).  Children are counted per
    key before the anti-join, so each side of a join has one row per key.
    """
    checks = (
        ("order_items.order_id -> orders", order_items, "order_id", orders, "order_id"),
        ("order_items.product_id -> products", order_items, "product_id", products, "product_id"),
        ("orders.customer_id -> customers", orders, "customer_id", customers, "customer_id"),
    )
    parts = []
    for name, child, col, parent, parent_col in checks:
        per_key = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        missing = per_key.join(parent.select(F.col(parent_col).alias(col)).distinct(), col, "left_anti")
        parts.append(missing.select(F.lit(name).alias("relationship"), F.col(col).cast("string").alias("key"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
