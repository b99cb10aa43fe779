"""Running revenue per month and region, headline KPIs and RFM state over the order-line stream.

Each micro-batch is appended to a line log partitioned by batch sequence.
For the orders the batch touches, the lines already in the log (earlier
batches only) are the "before" state and the same lines plus the batch are
the "after" state; both are reduced to current lines and to what these add to
revenue, lines and orders per order month, per normalised region, for the
whole business and per customer.  After less before gives only the
differences the batch makes: a re-sent line replaces its earlier contribution
instead of adding to it, exact repeats change nothing, and an order starts or
stops counting in a region when its first or last line there appears or goes.
Everything runs as Spark SQL in the JVM; the line log is only appended to,
never rewritten.

A ``foreachBatch`` sink adds a batch's differences to a report table per
dimension; all report tables are committed together under one ledger.  Every
step is keyed by the batch id -- the shared ledger and the log's
``seq=<batch id>`` folder -- and the differences are computed from earlier
batches only, so a batch Spark replays after a restart gives the same
differences and is applied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll import schemas
from tillroll.functions import month_start, norm_text, round_ratio_half_away
from tillroll.operators.current import current_lines
from tillroll.operators.metrics import combine_single_rows
from tillroll.plans.jobs import model_dir
from tillroll.sources.versioned import VersionedTableSet
from tillroll.streaming.order_stream import read_order_line_stream, table_stream_path

DIMENSIONS = ("month", "region", "all", "customer", "day")
LAST_ORDER_SCHEMA = "customer_id string, last_order_date date, lines_at_last bigint"
COLUMNS = [f.split(" ")[0] for f in schemas.ORDER_LINES.split(", ")]


def order_contributions(current: DataFrame) -> DataFrame:
    """What each current line adds to the revenue, lines and distinct orders of its ``(dimension, grp)``.

    Dimensions: order month (``yyyy-MM-dd`` of the month start), normalised
    region, the whole business (``grp`` null), each non-null customer, each
    order date, and each (customer, order date) as ``customer|yyyy-MM-dd``.

    An order counts once in every group that one of its lines is in.  Its first
    line counts it for all of them, so no row per order and group is ever kept:
    the lines of an order stand together already, and the rows can be added up
    per group right away.
    """
    day = F.col("order_date").cast("string")
    customer_day = F.when(F.col("customer_id").isNotNull(), F.concat_ws("|", "customer_id", day))
    grp = {
        "month": month_start("order_date").cast("string"),
        "region": norm_text("region"),
        "all": F.lit(None).cast("string"),
        "customer": F.col("customer_id"),
        "day": day,
        "customer_day": customer_day,
    }
    groups = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("grp")) for name, value in grp.items()])
    by_order = Window.partitionBy("order_id")
    lines = current.select("order_id", "product_name", "net_amount", groups.alias("groups")).select(
        "net_amount",
        "groups",
        (F.row_number().over(by_order.orderBy("product_name")) == 1).alias("first"),
        F.collect_set("groups").over(by_order).alias("in_order"),
    )

    def counted(revenue: Column, lines: Column, orders: Column):
        return lambda g: F.struct(
            g["dimension"].alias("dimension"), g["grp"].alias("grp"), revenue.alias("revenue"), lines.alias("lines"), orders.alias("orders")
        )

    own = F.transform("groups", counted(F.col("net_amount"), F.lit(1), F.col("first").cast("int")))
    others = F.when(F.col("first") & (F.size("in_order") > 1), F.array_except(F.flatten("in_order"), "groups"))
    nothing = F.lit(0).cast("decimal(18,2)")
    rest = F.transform(F.coalesce(others, F.slice("groups", 1, 0)), counted(nothing, F.lit(0), F.lit(1)))
    return lines.select(F.inline(F.concat(own, rest))).where(
        ~F.col("dimension").isin("customer", "customer_day") | F.col("grp").isNotNull()
    )


def batch_changes(earlier: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Differences ``(dimension, grp, revenue, lines, orders)`` that ``batch`` makes on top of ``earlier``.

    What the touched orders add up to with the batch, less what they did before it.
    """
    fresh = batch.select(*COLUMNS)
    if earlier is None:
        changes = order_contributions(current_lines(fresh))
    else:
        prior = earlier.select(*COLUMNS).join(fresh.select("order_id").distinct(), "order_id", "left_semi")
        before = order_contributions(current_lines(prior)).withColumns({c: -F.col(c) for c in ("revenue", "lines", "orders")})
        changes = order_contributions(current_lines(prior.unionByName(fresh))).unionByName(before)
    return changes.groupBy("dimension", "grp").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


REPORT_SCHEMA = "grp string, revenue decimal(28,2), lines bigint, orders bigint"


class RunningTotalsSink:
    """``foreachBatch`` sink: line log plus running-total tables committed together.

    The tables -- one per dimension and the latest-order table -- share one
    ledger, so they always reflect the same batches and a batch is applied to
    all of them or to none.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.log = f"{base}/line_log"
        self.tables = VersionedTableSet(
            spark, f"{base}/totals", {**{dim: REPORT_SCHEMA for dim in DIMENSIONS}, "last_order": LAST_ORDER_SCHEMA}
        )

    def current(self, name: str) -> DataFrame | None:
        """The committed running-total table ``name`` (a dimension or ``last_order``)."""
        return self.tables.current(name)

    def _earlier(self, batch_id: int) -> DataFrame | None:
        try:
            logged = self.spark.read.schema(f"{schemas.ORDER_LINES}, seq bigint").parquet(self.log)
        except AnalysisException:
            return None
        return logged.where(F.col("seq") < batch_id)

    def _logged(self, batch_id: int) -> bool:
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.log}/seq={batch_id}/_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:010d}"
        if not self.tables.is_applied(name):
            heads = self.tables.heads()
            earlier = self._earlier(batch_id)
            changes = batch_changes(earlier, batch).cache()
            frames = {}
            for dim in DIMENSIONS:
                delta = changes.where(F.col("dimension") == dim).drop("dimension")
                stored = self.tables.current(dim, heads)
                rows = delta if stored is None else stored.unionByName(delta)
                frames[dim] = rows.groupBy("grp").agg(
                    F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                    F.sum("lines").cast("bigint").alias("lines"),
                    F.sum("orders").cast("bigint").alias("orders"),
                )
            frames["last_order"] = advance_last_orders(self.tables.current("last_order", heads), changes, earlier, batch)
            self.tables.commit(frames, name, heads)
            changes.unpersist()
        if not self._logged(batch_id):
            batch.select(*COLUMNS).write.mode("append").parquet(f"{self.log}/seq={batch_id}")


def advance_last_orders(
    stored: DataFrame | None, changes: DataFrame, earlier: DataFrame | None, batch: DataFrame
) -> DataFrame:
    """New ``(customer_id, last_order_date, lines_at_last)`` after a batch's differences.

    A customer's latest order date only moves forward when lines are added on
    a later day; it moves back only when every current line on that day goes
    away (a re-sent line with another date or customer).  So each customer
    keeps its latest date and the number of current lines on it.  Only when
    that count drops to 0 is the customer's latest date recomputed from its
    logged lines -- rare, and never needed for a customer that merely keeps
    buying.
    """
    per_day = changes.where(F.col("dimension") == "customer_day").select(
        F.expr("substring(grp, 1, length(grp) - 11)").alias("customer_id"),
        F.to_date(F.expr("substring(grp, length(grp) - 9, 10)")).alias("day"),
        F.col("lines").alias("d"),
    )
    touched = per_day.groupBy("customer_id").agg(F.max(F.when(F.col("d") > 0, F.col("day"))).alias("new_day"))
    old = (
        stored.select("customer_id", F.col("last_order_date").alias("old_day"), F.col("lines_at_last").alias("old_n"))
        if stored is not None
        else touched.select("customer_id", F.lit(None).cast("date").alias("old_day"), F.lit(None).cast("bigint").alias("old_n")).limit(0)
    )
    at_new = per_day.select("customer_id", F.col("day").alias("new_day"), F.col("d").alias("d_new"))
    at_old = per_day.select("customer_id", F.col("day").alias("old_day"), F.col("d").alias("d_old"))
    state = (
        touched.join(old, "customer_id", "left")
        .join(at_new, ["customer_id", "new_day"], "left")
        .join(at_old, ["customer_id", "old_day"], "left")
    )
    moves_on = F.col("old_day").isNull() | (F.col("new_day") > F.col("old_day"))
    kept = F.coalesce(F.col("old_n"), F.lit(0)) + F.coalesce(F.col("d_old"), F.lit(0))
    updated = state.select(
        "customer_id",
        F.when(moves_on, F.col("new_day")).otherwise(F.col("old_day")).alias("last_order_date"),
        F.when(moves_on, F.col("d_new")).otherwise(kept).cast("bigint").alias("lines_at_last"),
    )
    settled = updated.where(F.col("last_order_date").isNotNull() & (F.col("lines_at_last") > 0))
    if stored is None:  # a first batch takes no line away
        return settled
    untouched = stored.join(touched.select("customer_id"), "customer_id", "left_anti")
    unsettled = updated.join(settled.select("customer_id"), "customer_id", "left_anti").select("customer_id")
    if unsettled.isEmpty():
        return untouched.unionByName(settled)
    logged = batch.select(*COLUMNS) if earlier is None else earlier.select(*COLUMNS).unionByName(batch.select(*COLUMNS))
    keys = logged.join(unsettled, "customer_id", "left_semi").select("order_id", "product_name").distinct()
    current = current_lines(logged.join(keys, ["order_id", "product_name"], "left_semi")).join(unsettled, "customer_id", "left_semi")
    latest = current.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    recomputed = (
        current.join(latest, "customer_id")
        .where(F.col("order_date") == F.col("last_order_date"))
        .groupBy("customer_id", "last_order_date")
        .agg(F.count(F.lit(1)).alias("lines_at_last"))
    )
    return untouched.unionByName(settled).unionByName(recomputed)


def run_running_totals(spark: SparkSession, stream: DataFrame, base: str) -> RunningTotalsSink:
    """Run the running totals over ``stream`` with its checkpoint and tables below ``base``."""
    sink = RunningTotalsSink(spark, base)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def monthly_totals(sink: RunningTotalsSink) -> DataFrame:
    """``month, revenue, lines`` for every order month that has current lines."""
    table = sink.current("month")
    return table.where(F.col("lines") > 0).select(
        F.to_date("grp").alias("month"), "revenue", "lines"
    )


def region_totals(sink: RunningTotalsSink) -> DataFrame:
    """``region, revenue, orders`` for every normalised region that has current lines."""
    table = sink.current("region")
    return table.where(F.col("lines") > 0).select(F.col("grp").alias("region"), "revenue", "orders")


def headline_totals(sink: RunningTotalsSink) -> DataFrame:
    """Headline KPIs from the running totals: revenue, orders, average order value, buyers."""
    everything = sink.current("all").select(
        F.when(F.col("lines") > 0, F.col("revenue")).alias("total_revenue"), F.col("orders").alias("total_orders")
    )
    buyers = sink.current("customer").agg(F.count_if(F.col("lines") > 0).alias("unique_customers"))
    row = combine_single_rows(everything, buyers)
    return row.select(
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        round_ratio_half_away(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
    )


def rfm_totals(sink: RunningTotalsSink) -> DataFrame:
    """``customer_id, last_order_date, recency_days, frequency, monetary`` for every buyer.

    Frequency and spend come from the per-customer totals, the latest order
    date from the maintained last-order table, and recency counts from the
    latest order date of all current lines (the last day with lines).
    """
    days = sink.current("day")
    latest = days.where(F.col("lines") > 0).agg(F.max(F.to_date("grp"))).scalar()
    buyers = sink.current("customer").where(F.col("lines") > 0)
    return buyers.join(sink.current("last_order"), buyers["grp"] == F.col("customer_id")).select(
        "customer_id",
        "last_order_date",
        F.datediff(latest, F.col("last_order_date")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )


def stream_rfm_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer last order date, recency, frequency and spend, kept current."""
    base = model_dir(spark, "stream/running_totals", root)
    return rfm_totals(run_running_totals(spark, read_order_line_stream(spark, table_stream_path(root)), base))


def stream_headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Running headline KPIs over the stream, equal to the batch KPIs of the same lines."""
    base = model_dir(spark, "stream/running_totals", root)
    return headline_totals(run_running_totals(spark, read_order_line_stream(spark, table_stream_path(root)), base))


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue and line count per order month, with corrections replacing earlier versions."""
    base = model_dir(spark, "stream/running_totals", root)
    return monthly_totals(run_running_totals(spark, read_order_line_stream(spark, table_stream_path(root)), base))


def stream_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue and distinct orders per normalised region."""
    base = model_dir(spark, "stream/running_totals", root)
    return region_totals(run_running_totals(spark, read_order_line_stream(spark, table_stream_path(root)), base))
