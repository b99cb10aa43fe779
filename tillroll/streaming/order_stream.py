"""Running reports over the order-line stream, restartable from a checkpoint.

Order lines arrive as files (daily exports) and are read with Structured
Streaming's file source and an explicit schema.  Each micro-batch goes through
``foreachBatch``:

1. without reports, it is upserted into a versioned store of current lines (the
   latest ``received_at`` per ``(order_id, product_name)`` wins; exact repeats
   apply once; late rows of any age are applied).  Only the keys in the batch
   are de-duplicated again; the other stored lines are copied;
2. with validation reports, it joins the stored raw rows in one shuffle, which
   finds the rules each row breaks, the current lines and the line keys that
   the batch touches.  The store of current lines and every report are then
   read off the stored rows without another shuffle, and the report rows of the
   touched keys are appended to an ``updates`` log.

The arrival monitor (``line_versions``) instead keeps line versions in Spark's
streaming state, and running revenue, headline KPIs and RFM state live in
``tillroll.streaming.order_state``.

The batch id goes into each table's ledger in the same commit, so a batch that
Spark replays after a restart is recognised and skipped: no row is lost or
applied twice.  Re-sent corrections replace their earlier contribution instead
of adding to it, which a plain streaming aggregation could not do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import month_start, utc_date
from tillroll.operators import quality
from tillroll.operators.current import LINE_KEY
from tillroll.plans.incremental import upsert_lines
from tillroll.plans.jobs import model_dir
from tillroll.sources.versioned import VersionedTable

ROW_ID = ["order_id", "product_name", "received_at"]
COLUMNS = [f.split(" ")[0] for f in schemas.ORDER_LINES.split(", ")]
CHECKED_ROWS = f"{schemas.ORDER_LINES}, broken array<string>, current boolean, touched boolean"


def read_order_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of order lines from the Parquet files arriving under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(root: str) -> str:
    """Glob that streams the files of the ``order_lines`` table below ``root``."""
    return f"{root.rstrip('/')}/order_line[s].parquet"


def check_rows(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """All raw rows, exact repeats once, with what validation says of each after ``rows`` arrived.

    ``broken`` lists the rules a row breaks, ``current`` marks the latest row of
    each line key and ``touched`` the keys that ``rows`` has.  One shuffle and one
    sort serve all three.
    """
    arrived = rows.select(*COLUMNS, F.lit(True).alias("touched"))
    if stored is not None:
        arrived = stored.select(*COLUMNS, F.lit(False).alias("touched")).unionByName(arrived)
    others = [F.first(c).alias(c) for c in COLUMNS if c not in ROW_ID]
    distinct = arrived.repartition("order_id").groupBy(*ROW_ID).agg(*others, F.max("touched").alias("touched"))
    by_line = Window.partitionBy(*LINE_KEY)
    return quality.flag_distinct_rows(distinct).select(
        *COLUMNS,
        "broken",
        F.lead(F.lit(1)).over(by_line.orderBy("received_at")).isNull().alias("current"),
        F.max("touched").over(by_line).alias("touched"),
    )


class ReportState:
    """A validation report in a versioned table; ``compute`` takes it from the checked rows, row by row."""

    def __init__(self, spark: SparkSession, base: str, compute: Callable[[DataFrame], DataFrame]):
        self.table = VersionedTable(spark, f"{base}/state")
        self.updates = f"{base}/updates"
        self.compute = compute

    def refresh(self, checked: DataFrame, batch: str) -> None:
        """Replace the report by that of the ``checked`` rows and log the rows of the keys that ``batch`` touched."""
        if self.table.is_applied(batch):
            return
        self.table.commit(self.compute(checked), [batch])
        self.compute(checked.where("touched")).withColumn("batch", F.lit(batch)).write.mode("append").parquet(self.updates)

    def current(self) -> DataFrame | None:
        return self.table.current()


class OrderLineStreamSink:
    """``foreachBatch`` handler: bring the line store up to date, then every report."""

    def __init__(self, spark: SparkSession, base: str, reports: dict[str, ReportState], keep_raw: bool = False):
        self.spark = spark
        self.lines = VersionedTable(spark, f"{base}/lines", schemas.ORDER_LINES)
        self.raw = VersionedTable(spark, f"{base}/raw_rows", CHECKED_ROWS) if keep_raw else None
        self.reports = reports

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:010d}"
        rows = batch.select(*COLUMNS)
        if self.raw is None:
            if not self.lines.is_applied(name):
                self.lines.commit(upsert_lines(self.lines.current(), rows), [name], sort_within=("order_id",))
            return
        if self.raw.is_applied(name):
            checked = self.raw.current()
        else:
            checked = self.raw.commit(check_rows(self.raw.current(), rows), [name], sort_within=("order_id",))
        if not self.lines.is_applied(name):
            self.lines.commit(checked.where("current").select(*COLUMNS), [name], sort_within=("order_id",))
        for report in self.reports.values():
            report.refresh(checked, name)


def run_stream(stream: DataFrame, sink: OrderLineStreamSink, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- report definitions ---------------------------------------------------------------


def _validation_state(spark: SparkSession, base: str) -> ReportState:
    return ReportState(spark, f"{base}/quarantine", quality.violations)


def _clean_state(spark: SparkSession, base: str) -> ReportState:
    return ReportState(spark, f"{base}/clean", lambda checked: quality.clean_rows(checked).select(*COLUMNS))


REPORTS = {
    "quarantine": _validation_state,
    "clean": _clean_state,
}


def stream_reports(
    spark: SparkSession,
    stream: DataFrame,
    base: str,
    reports: Sequence[str],
) -> tuple[OrderLineStreamSink, dict[str, ReportState]]:
    """Run the stream into the line store and the named reports below ``base``."""
    states = {name: REPORTS[name](spark, base) for name in reports}
    sink = OrderLineStreamSink(spark, base, states, keep_raw=bool(states))
    run_stream(stream, sink, f"{base}/_checkpoint")
    return sink, states


def _run(spark: SparkSession, root: str, job: str, reports: Sequence[str]):
    base = model_dir(spark, f"stream/{job}", root)
    return stream_reports(spark, read_order_line_stream(spark, table_stream_path(root)), base, reports)


def stream_ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines into the stored current-line table; returns that table."""
    sink, _ = _run(spark, root, "ingest", [])
    return sink.lines.current()


def line_versions(stream: DataFrame, group: Column) -> DataFrame:
    """Streaming state of the arrival monitors: the versions of each line, with the batch that brought them.

    ``group`` names what arrivals are counted by.  ``seen`` is the time of the
    micro-batch, which Spark keeps in the checkpoint, so a replayed batch carries
    the same one.  Emit it with output mode ``update``.
    """
    version = F.struct(
        "received_at",
        F.current_timestamp().alias("seen"),
        group,
        F.datediff(utc_date("received_at"), F.col("order_date")).alias("delay"),
    )
    return stream.select(*LINE_KEY, version.alias("version")).groupBy(*LINE_KEY).agg(F.collect_set("version").alias("versions"))


def version_changes(updated: DataFrame) -> DataFrame:
    """Versions that a micro-batch adds (``sign`` 1) or takes back (-1), with how many came ``earlier`` and ``later``.

    ``updated`` has the lines it touched, with all their versions.  Every line is
    counted as it is now and taken back as it was before the batch, because a
    version that arrives late changes what the others count as.
    """
    ordered = F.array_sort("versions")
    repeat = lambda v, i: (i > 0) & (F.get(F.col("ordered"), i - 1)["received_at"] == v["received_at"])
    latest = F.array_max(F.transform("versions", lambda v: v["seen"]))
    lines = updated.select(ordered.alias("ordered"), latest.alias("latest"))
    lines = lines.select("latest", F.filter("ordered", lambda v, i: ~F.coalesce(repeat(v, i), F.lit(False))).alias("after"))
    lines = lines.withColumn("before", F.filter("after", lambda v: v["seen"] < F.col("latest")))

    def counted(versions: str, sign: int) -> DataFrame:
        each = lines.select(F.size(versions).alias("size"), F.posexplode(versions).alias("earlier", "version"))
        return each.select(F.lit(sign).alias("sign"), "earlier", (F.col("size") - 1 - F.col("earlier")).alias("later"), "version.*")

    return counted("after", 1).unionByName(counted("before", -1))


def arrival_changes(updated: DataFrame, late_after_days: int = 2) -> DataFrame:
    """What a micro-batch adds to the arrival counts of each order month."""
    changes = version_changes(updated).select(
        "month",
        F.col("sign").alias("rows_received"),
        (F.col("sign") * (F.col("delay") > late_after_days).cast("int")).alias("late_rows"),
        (F.col("sign") * (F.col("earlier") > 0).cast("int")).alias("resent_rows"),
        F.col("delay").alias("max_delay_days"),
    )
    return add_arrivals(changes)


def add_arrivals(counts: DataFrame) -> DataFrame:
    """Arrival counts added up per order month."""
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("rows_received", "late_rows", "resent_rows")]
    return counts.groupBy("month").agg(*totals, F.max("max_delay_days").cast("int").alias("max_delay_days"))


def file_changes(updated: DataFrame) -> DataFrame:
    """What a micro-batch adds to the arrival counts of each export file, those of earlier batches included."""
    changes = version_changes(updated).select(
        "source_file",
        F.col("sign").alias("rows_received"),
        (F.col("sign") * (F.col("later") > 0).cast("int")).alias("superseded_rows"),
        (F.col("sign") * F.col("delay")).alias("total_delay_days"),
        F.col("delay").alias("max_delay_days"),
    )
    return add_file_arrivals(changes)


def add_file_arrivals(counts: DataFrame) -> DataFrame:
    """Arrival counts added up per export file."""
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("rows_received", "superseded_rows", "total_delay_days")]
    return counts.groupBy("source_file").agg(*totals, F.max("max_delay_days").cast("int").alias("max_delay_days"))


class ArrivalSink:
    """``foreachBatch`` sink that adds what ``changes`` finds in each micro-batch to the stored counts.

    The batch id goes into the table's ledger, so a replayed batch is skipped.
    """

    def __init__(self, spark: SparkSession, base: str, changes: Callable, add: Callable):
        self.table = VersionedTable(spark, base)
        self.changes = changes
        self.add = add

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:010d}"
        if self.table.is_applied(name):
            return
        stored = self.table.current()
        changes = self.changes(batch)
        self.table.commit(changes if stored is None else self.add(stored.unionByName(changes)), [name])


def stream_late_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrival monitoring per order month: rows, late rows, re-sent rows, longest delay."""
    base = model_dir(spark, "stream/late_lines", root)
    return run_arrival_monitor(spark, read_order_line_stream(spark, table_stream_path(root)), base)


def stream_arrivals_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Arrival monitoring per export file: rows, rows that a later re-send replaces, mean and longest delay."""
    base = model_dir(spark, "stream/file_arrivals", root)
    return run_file_monitor(spark, read_order_line_stream(spark, table_stream_path(root)), base)


def _count_arrivals(versions: DataFrame, sink: ArrivalSink, base: str) -> DataFrame:
    query = (
        versions.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.table.current()


def run_arrival_monitor(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Run the arrival monitor on ``stream`` with its checkpoint and table below ``base``."""
    sink = ArrivalSink(spark, f"{base}/by_month", arrival_changes, add_arrivals)
    return _count_arrivals(line_versions(stream, month_start("order_date").alias("month")), sink, base)


def run_file_monitor(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Run the arrival monitor by export file on ``stream``, with its checkpoint and table below ``base``."""
    sink = ArrivalSink(spark, f"{base}/by_file", file_changes, add_file_arrivals)
    counts = _count_arrivals(line_versions(stream, F.col("source_file")), sink, base)
    mean = (F.col("total_delay_days") / F.col("rows_received")).alias("avg_delay_days")
    return counts.select("source_file", "rows_received", "superseded_rows", mean, "max_delay_days")


def stream_validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validate arriving rows: clean rows to one table, violations with their rules to a quarantine."""
    _, states = _run(spark, root, "validation", ["quarantine", "clean"])
    return states["quarantine"].current()
