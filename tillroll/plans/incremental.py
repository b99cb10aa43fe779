"""Incremental loads: upsert export files into the stored order-line table, and
upsert the customer dimension from the customer master and the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import norm_text
from tillroll.operators.current import LINE_KEY, current_lines
from tillroll.plans.jobs import model_dir
from tillroll.sources import read_customer_master, read_order_lines
from tillroll.sources.versioned import VersionedTable

ORDER_LINE_COLUMNS = [f.split(" ")[0] for f in schemas.ORDER_LINES.split(", ")]


def upsert_lines(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Stored lines plus incoming rows, one row per line key, the latest received winning.

    Only the keys the incoming rows touch are de-duplicated again: stored
    lines of other keys are copied through an anti-join on the incoming keys
    (a broadcast when the batch is small, as measured by adaptive execution),
    so a commit does not shuffle the whole stored table.  Applying the same
    rows twice, or batches in any order, gives the same table.
    """
    rows = incoming.select(*ORDER_LINE_COLUMNS)
    if stored is None:
        return current_lines(rows)
    keys = rows.select(*LINE_KEY).distinct()
    untouched = stored.select(*ORDER_LINE_COLUMNS).join(keys, list(LINE_KEY), "left_anti")
    touched = stored.select(*ORDER_LINE_COLUMNS).join(keys, list(LINE_KEY), "left_semi").unionByName(rows)
    return untouched.unionByName(current_lines(touched).select(*ORDER_LINE_COLUMNS))


def batch_versions(lines: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """(batch_col, first_received, batch) per export file.

    ``batch`` names the file together with its row count and a sum over the hashes
    of its rows, so a file that gains or changes rows becomes a new batch.
    """
    checksum = F.sum(F.xxhash64(*ORDER_LINE_COLUMNS).cast("decimal(20,0)"))
    version = F.concat_ws("|", F.col(batch_col), F.count(F.lit(1)), checksum)
    return lines.groupBy(batch_col).agg(F.min("received_at").alias("first_received"), version.alias("batch"))


def apply_batches(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    files_per_commit: int | None = None,
    batch_col: str = "source_file",
) -> DataFrame:
    """Upsert every not yet applied batch of ``lines`` into the versioned line table at ``store``.

    Batches go in order of their earliest ``received_at``.  Because the upsert
    keeps the latest version of each line, several batches can be merged in
    one commit with the same result as one commit each; ``files_per_commit``
    bounds how many go into one commit (``None``: all pending batches at once).
    Batches recorded in the ledger are skipped, so a restart after a stop
    repeats at most the commit that was in flight, which is harmless.  A file
    that has changed since it was applied is applied again as a whole.
    """
    table = VersionedTable(spark, store, schemas.ORDER_LINES)
    applied = table.applied()
    versions = batch_versions(lines, batch_col)
    if applied is not None:
        versions = versions.join(applied, "batch", "left_anti")
    # One row per export file reaches the driver: names, not lines.
    order = versions.orderBy("first_received", batch_col).select(batch_col, "batch").collect()
    step = files_per_commit or max(len(order), 1)
    for start in range(0, len(order), step):
        chunk = order[start : start + step]
        files = spark.createDataFrame([(r[0],) for r in chunk], f"{batch_col} string")
        incoming = lines.join(files, lines[batch_col].eqNullSafe(files[batch_col]), "left_semi")
        table.commit(upsert_lines(table.current(), incoming), [r["batch"] for r in chunk], sort_within=("order_id",))
    result = table.current()
    if result is None:
        return spark.createDataFrame([], schemas.ORDER_LINES)
    return result


def merge_order_line_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply each export file of the order lines as an upsert into the stored line table.

    Without a ``store`` of its own, a changed table starts a new one, so that rows taken
    out of it don't stay.
    """
    store = store or model_dir(spark, "line_store", root)
    return apply_batches(spark, read_order_lines(spark, root), store)


def merged_customers(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Customer dimension from the master and the customers seen on order lines.

    Master rows give name, signup date, lower-cased region and the trimmed,
    lower-cased email.  Ids only seen on lines get the id as name, their
    earliest order date as signup date and the normalised region of their
    earliest line by ``(order_date, order_id, product_name)``.  Lines are
    reduced to one row per customer before the full outer join with the master.
    """
    earliest = F.struct("order_date", "order_id", "product_name", "received_at")
    seen = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"), F.min_by(norm_text("region"), earliest).alias("line_region"))
    )
    known = master.select(
        "customer_id",
        "customer_name",
        norm_text("email").alias("email"),
        F.lower("region").alias("region"),
        "acquired_date",
    )
    joined = known.join(seen, "customer_id", "full_outer")
    in_master = F.col("customer_name").isNotNull()
    return joined.select(
        "customer_id",
        F.when(in_master, F.col("customer_name")).otherwise(F.col("customer_id")).alias("customer_name"),
        F.when(in_master, F.col("email")).alias("email"),
        F.when(in_master, F.col("region")).otherwise(F.col("line_region")).alias("region"),
        F.when(in_master, F.col("acquired_date")).otherwise(F.col("first_order")).alias("acquired_date"),
        in_master.alias("in_master"),
        F.col("first_order").isNotNull().alias("has_orders"),
    )


MERGED_CUSTOMERS = (
    "customer_id string, customer_name string, email string, region string, acquired_date date, "
    "in_master boolean, has_orders boolean"
)


def upsert_customers(spark: SparkSession, merged: DataFrame, store: str) -> DataFrame:
    """Replace stored customer rows by ``customer_id`` with ``merged`` (others are kept)."""
    table = VersionedTable(spark, store, MERGED_CUSTOMERS)
    stored = table.current()
    rows = merged if stored is None else stored.join(merged.select("customer_id"), "customer_id", "left_anti").unionByName(merged)
    return table.commit(rows, [], sort_within=("customer_id",))


def merge_customer_master(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the customer dimension from the customer master and the order lines.

    A ``store`` that is passed keeps customers who are in neither table any more; without
    one, changed tables start a new one.
    """
    store = store or model_dir(spark, "customer_store", root)
    merged = merged_customers(read_order_lines(spark, root), read_customer_master(spark, root))
    return upsert_customers(spark, merged, store)
