"""How customers, prices and reported figures changed over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, utc_date
from tillroll.operators.current import LINE_KEY

MONEY = "decimal(28,2)"


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-order month who buy in each later month, and what they spend.

    Lines are summed per customer and month before the first month is looked up,
    so a customer with a large share of all lines adds one row per month.
    Lines without a customer are left out.
    """
    monthly = (
        lines.where("customer_id is not null")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    counted = monthly.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    everyone = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counted.withColumn("retention", F.col("customers") / everyone)


def _number_runs(rows: DataFrame, value: str, within: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the unbroken runs of equal ``value`` from 1 on."""
    ordered = Window.partitionBy(*within).orderBy(*order)
    starts = F.coalesce(F.col(value) != F.lag(value).over(ordered), F.lit(True)).cast("int")
    return rows.withColumn("_starts", starts).withColumn(name, F.sum("_starts").over(ordered).cast("int")).drop("_starts")


def product_price_history(lines: DataFrame) -> DataFrame:
    """Every period in which a product sold at one unit price.

    Runs of one price are first found within each day and then joined over the
    days, so no task has to sort all lines of a popular product.
    """
    totals = [F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum("revenue").cast(MONEY).alias("revenue")]
    sold = lines.select("product_name", "order_date", "order_id", "unit_price", F.col("quantity").alias("units_sold"), F.col("net_amount").alias("revenue"))
    daily = _number_runs(sold, "unit_price", ["product_name", "order_date"], ["order_id"], "run")
    daily = daily.groupBy("product_name", "order_date", "run", "unit_price").agg(*totals)
    periods = _number_runs(daily, "unit_price", ["product_name"], ["order_date", "run"], "period")
    return periods.groupBy("product_name", "period", "unit_price").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"), *totals
    )


def revenue_as_reported(raw: DataFrame) -> DataFrame:
    """Revenue of each order month as it was known at the end of each later month.

    ``raw`` has every version of every line.  A version counts from the month it
    arrives in until a later one replaces it, so each arrival adds its own amount
    and takes back the one before; running totals of these changes give the report.
    """
    arrivals = Window.partitionBy(*LINE_KEY).orderBy("received_at")
    versions = raw.repartition("order_id").select(
        *LINE_KEY, "received_at", "net_amount", month_start("order_date").alias("order_month"), month_start(utc_date("received_at")).alias("report_month")
    )
    # Only the last version of a month is still known at its end.
    known = versions.withColumn("_next", F.lead("report_month").over(arrivals)).where("_next is null or _next <> report_month")
    replaced = known.withColumns({"_month": F.lag("order_month").over(arrivals), "_amount": F.lag("net_amount").over(arrivals)})
    entry = lambda month, lines, amount: F.struct(month.alias("order_month"), F.lit(lines).alias("lines"), amount.cast(MONEY).alias("change"))
    entries = F.array(entry(F.col("order_month"), 1, F.col("net_amount")), entry(F.col("_month"), -1, -F.col("_amount")))
    changes = (
        replaced.select("report_month", F.explode(entries).alias("entry")).select("report_month", "entry.*").where("order_month is not null")
        .groupBy("order_month", "report_month").agg(F.sum("lines").alias("lines"), F.sum("change").cast(MONEY).alias("change"))
    )
    # From here on there is at most one row per pair of months.
    by_report = Window.partitionBy("order_month").orderBy("report_month")
    until = F.coalesce(F.add_months(F.lead("report_month").over(by_report), -1), F.max("report_month").over(Window.partitionBy()))
    totals = changes.select(
        "order_month",
        F.sum("lines").over(by_report).cast("bigint").alias("lines"),
        F.sum("change").over(by_report).cast(MONEY).alias("revenue"),
        "change",
        F.sequence("report_month", until, F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    return totals.where("lines > 0").select("*", F.posexplode("months").alias("place", "report_month")).select(
        "report_month", "order_month", "lines", "revenue", F.when(F.col("place") == 0, F.col("change")).otherwise(F.lit(0)).cast(MONEY).alias("change")
    )


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Each category's revenue against the same month a year earlier, split into what changed it.

    Per product sold in both months: more or fewer units at last year's net price
    (volume), another list price (price) and another share given away (discount).
    Products sold in only one of them make up the range effect.  The four effects add
    up to the difference in revenue.
    """
    sold = lines.groupBy("category", "product_name", month_start("order_date").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net")
    )
    # Every month's sales count as they are, and again as those of the year before.
    uses = F.array(F.struct("month", F.lit(1).alias("year")), F.struct(F.add_months("month", 12).alias("month"), F.lit(0).alias("year")))
    used = sold.withColumn("use", F.explode(uses)).select("category", "product_name", "use.*", "units", "gross", "net")
    amount = lambda name, year: F.coalesce(F.sum(F.when(F.col("year") == year, F.col(name))), F.lit(0))
    products = used.groupBy("category", "product_name", "month").agg(
        F.max("year").alias("sold_now"),
        *[amount(name, year).alias(f"{name}{year}") for name in ("units", "gross", "net") for year in (0, 1)],
    )
    units0, units1, gross0, gross1, net0, net1 = (F.col(f"{n}{y}").cast("double") for n in ("units", "gross", "net") for y in (0, 1))
    lasting = (units0 > 0) & (gross0 > 0) & (units1 > 0)
    effects = {
        "volume_effect": F.when(lasting, (units1 - units0) * net0 / units0),
        "price_effect": F.when(lasting, (gross1 - units1 * gross0 / units0) * net0 / gross0),
        "discount_effect": F.when(lasting, net1 - gross1 * net0 / gross0),
        "range_effect": F.when(~lasting, net1 - net0),
    }
    compared = products.groupBy("month", "category").agg(
        F.max("sold_now").alias("sold_now"),
        F.sum("net1").cast(MONEY).alias("revenue"),
        F.sum("net0").cast(MONEY).alias("revenue_year_before"),
        *[F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 6).alias(name) for name, effect in effects.items()],
    )
    # From here on there is one row per month and category.
    with_sales, all_rows = F.when(F.col("sold_now") == 1, F.col("month")), Window.partitionBy()
    spans = compared.withColumns({"_first": F.min(with_sales).over(all_rows), "_last": F.max(with_sales).over(all_rows)})
    return spans.where((F.col("month") >= F.add_months("_first", 12)) & (F.col("month") <= F.col("_last"))).drop("sold_now", "_first", "_last")
