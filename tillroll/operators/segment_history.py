"""Every buyer's RFM segment at the end of each month, under one stored model.

Orders and spend are summed per customer and month once.  Running totals over
these rows give the state at each month's end, so no month reads the order
lines again and a customer adds at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.segmentation import raw_features

MONEY = "decimal(28,2)"


def customer_months(lines: DataFrame) -> DataFrame:
    """New orders, spend and latest order date per customer and month, lines without a customer included.

    An order with lines in several months is new in the first one only.
    """
    by_order = lines.groupBy("order_id", "customer_id", month_start("order_date").alias("month")).agg(
        F.sum("net_amount").alias("spend"), F.max("order_date").alias("last_date")
    )
    first_month = F.min("month").over(Window.partitionBy("order_id", "customer_id"))
    return by_order.withColumn("_new", (F.col("month") == first_month).cast("int")).groupBy("customer_id", "month").agg(
        F.sum("_new").alias("new_orders"), F.sum("spend").cast(MONEY).alias("spend"), F.max("last_date").alias("last_date")
    )


def latest_rfm(months: DataFrame) -> DataFrame:
    """Recency, frequency and spend per buyer over all months, as ``metrics.rfm_metrics`` has them, from ``customer_months``."""
    latest = months.agg(F.max("last_date").alias("latest")).scalar()
    return months.where("customer_id is not null").groupBy("customer_id").agg(
        F.datediff(latest, F.max("last_date")).alias("recency_days"), F.sum("new_orders").alias("frequency"), F.sum("spend").cast(MONEY).alias("monetary")
    )


def segment_model(segments: DataFrame) -> DataFrame:
    """What it takes to place a buyer in one of the given segments: one row per segment.

    For each feature: ``<name>_mean`` and ``<name>_deviation`` of all segmented buyers,
    and ``<name>_centre``, the segment's own mean on that scale.
    """
    features = raw_features()
    buyers = segments.where("segment is not null")
    scale = buyers.agg(
        F.struct(*[f(c).alias(f"{n}_{name}") for n, c in features.items() for f, name in ((F.avg, "mean"), (F.stddev_pop, "deviation"))]).alias("s")
    ).scalar()
    model = buyers.groupBy("segment").agg(*[F.avg(c).alias(n) for n, c in features.items()])
    columns = []
    for name in features:
        mean, deviation = scale.getField(f"{name}_mean"), scale.getField(f"{name}_deviation")
        columns += [mean.alias(f"{name}_mean"), deviation.alias(f"{name}_deviation"), _scaled(F.col(name), mean, deviation).alias(f"{name}_centre")]
    return model.select("segment", *columns)


def _scaled(value: Column, mean: Column, deviation: Column) -> Column:
    return F.when(deviation > 0, (value - mean) / deviation).otherwise(F.lit(0.0))


def nearest_segment(model: Sequence[Row], state: Column, latest: Column) -> Column:
    """Segment of the model whose centre is nearest to a buyer's ``state`` when the latest order date is ``latest``; null without spend.

    ``state`` has ``last_date, log_frequency, log_monetary, monetary``.
    """
    values = {"recency": F.datediff(latest, state["last_date"]).cast("double"), "log_frequency": state["log_frequency"], "log_monetary": state["log_monetary"]}

    def distance(segment: Row) -> Column:
        total = F.lit(0.0)
        for name, value in values.items():
            scaled = _scaled(value, F.lit(segment[f"{name}_mean"]), F.lit(segment[f"{name}_deviation"]))
            total = total + F.pow(scaled - F.lit(segment[f"{name}_centre"]), 2)
        return total

    nearest = F.array_min(F.array(*[F.struct(distance(m).alias("distance"), F.lit(m["segment"]).alias("segment")) for m in model]))
    return F.when(state["monetary"] > 0, nearest["segment"]) if model else F.lit(None).cast("string")


def _months_until(end: Column) -> Column:
    return F.explode(F.sequence(F.col("month"), end, F.expr("INTERVAL 1 MONTH")))


def segment_history(months: DataFrame, model: DataFrame) -> DataFrame:
    """One row per month and customer who has bought by its end, from ``customer_months`` and ``segment_model``.

    Recency counts from the latest order date of anyone by that month's end.
    ``previous_segment`` is the customer's segment a month earlier.  The model has one
    row per segment; its figures become constants of the rows' expressions.
    """
    last_month = months.agg(F.max("month").alias("month")).scalar()
    by_month = Window.partitionBy().orderBy("month")
    dates = months.groupBy("month").agg(F.max("last_date").alias("last_date"))
    calendar = dates.select("month", F.max("last_date").over(by_month).alias("latest"), F.lead("month").over(by_month).alias("_next"))
    calendar = calendar.select("latest", _months_until(F.coalesce(F.add_months("_next", -1), "month")).alias("month"))
    calendar = calendar.withColumn("latest_before", F.lag("latest").over(by_month))

    by_customer = Window.partitionBy("customer_id").orderBy("month")
    totals = months.where("customer_id is not null").select(
        "customer_id",
        "month",
        F.lead("month").over(by_customer).alias("_next"),
        F.sum("new_orders").over(by_customer).alias("frequency"),
        F.sum("spend").over(by_customer).cast(MONEY).alias("monetary"),
        F.max("last_date").over(by_customer).alias("last_date"),
    )
    # Only recency changes in months without an order, so the rest of a buyer's state is worked out before those are added.
    features = raw_features()
    state = F.struct("last_date", "monetary", *[features[name].alias(name) for name in ("log_frequency", "log_monetary")])
    totals = totals.withColumn("state", state).withColumns({"since": F.col("month"), "state_before": F.lag("state").over(by_customer)})
    states = totals.withColumn("month", _months_until(F.coalesce(F.add_months("_next", -1), last_month)))
    # The calendar has one row per month, however many lines there are.
    states = states.join(F.broadcast(calendar), "month")
    # The segment a month earlier follows from the state of that month, without sorting all months of all buyers.
    before = F.when(F.col("month") == F.col("since"), F.col("state_before")).otherwise(F.col("state"))
    segments = model.collect()
    return states.select(
        "month",
        "customer_id",
        F.datediff("latest", "last_date").alias("recency_days"),
        "frequency",
        "monetary",
        nearest_segment(segments, F.col("state"), F.col("latest")).alias("segment"),
        nearest_segment(segments, before, F.col("latest_before")).alias("previous_segment"),
    )


def segment_moves(history: DataFrame) -> DataFrame:
    """Customers who moved from one segment to another, per month."""
    moved = history.where("previous_segment <> segment")
    return moved.groupBy("month", "previous_segment", "segment").agg(F.count(F.lit(1)).alias("customers"))
