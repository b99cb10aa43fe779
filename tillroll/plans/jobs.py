"""Batch jobs that store their results: star load, validation with quarantine,
clean CSV extract, forecast, segmentation, BI export and the end-to-end run.

Every job replaces its earlier output, so a run that stops part way and is
started again ends with the same stored tables.  Outputs go below the folder a
caller passes, or by default below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a subfolder named for the job and the input.
Intermediate results that several outputs share are checkpointed or written
once there and read back, which also cuts the lineage.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import norm_text, zero_if_null
from tillroll.operators import backtest, daily_totals, metrics, quality, segment_history, segmentation, star
from tillroll.operators.current import current_lines, normalized_lines
from tillroll.operators.forecast import series_arrays
from tillroll.operators.timeseries import monthly_revenue_dense
from tillroll.plans.models import revenue_forecast
from tillroll.session import work_dir
from tillroll.sources import read_order_lines, read_result_csv, read_star, write_csv, write_star, write_table
from tillroll.sources.tables import read_sales_csv

STAR_TABLES = ("customers", "products", "orders", "order_items")

# Version of the stored layouts (tables, ledgers, stream checkpoints).  Raise it
# when a change makes earlier stored output or checkpoints unusable, so that
# runs of the new code start from fresh folders instead of resuming old state.
STATE_LAYOUT = "9"


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of ``job`` run on the tables below ``root``."""
    tag = hashlib.sha1(f"{root.rstrip('/')}|{STATE_LAYOUT}".encode()).hexdigest()[:12]
    return work_dir(spark, f"{job}/{tag}")


def input_version(spark: SparkSession, root: str) -> str:
    """Changes whenever a file of the sales tables below ``root`` does (its path, length or modification time)."""
    jvm, found = spark.sparkContext._jvm, []
    for table in ("order_lines", "customer_master", "product_catalog"):
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def model_dir(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of a job or stream that goes on from its stored state while its input stays the same."""
    return f"{output_dir(spark, job, root)}/{input_version(spark, root)}"


def _counts(spark: SparkSession, tables: dict[str, str], name_col: str, reader) -> DataFrame:
    parts = [reader(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count") for name, path in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def stage_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines computed once and checkpointed to the shared checkpoint folder.

    Every table of the star is built from this copy, so the raw lines are
    de-duplicated once per run instead of once per table, and the copy keeps
    its partitioning on ``order_id``: orders and order items are then built
    without another shuffle.  A lost executor re-reads the checkpoint instead
    of recomputing the de-duplication.
    """
    return current_lines(read_order_lines(spark, root)).checkpoint(eager=True)


def store_star(lines: DataFrame, out: str) -> None:
    """Build the four tables from current lines and replace those below ``out``.

    The products are stored first.  Order items take their ids from the stored
    table: Spark knows its size and sends a small one to all lines instead of
    shuffling the lines by product.
    """
    built = star.build_star(lines)
    write_star(built, out, ("products",))
    products = lines.sparkSession.read.schema(schemas.STAR_SCHEMAS["products"]).parquet(f"{out}/products")
    items = star.build_order_items(lines, products)
    write_star(built._replace(order_items=items), out, ("customers", "orders", "order_items"))


def load_sales_star(spark: SparkSession, root: str, out: str | None = None, current: DataFrame | None = None) -> DataFrame:
    """Build and replace the customers, products, orders and order_items tables.

    ``current`` are the staged current lines of ``root``, if the caller has them.
    Returns ``(table_name, row_count)`` read from the written tables.
    """
    out = out or model_dir(spark, "star", root)
    store_star(current or stage_current_lines(spark, root), out)
    return star_counts(spark, out)


def load_star_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Build and replace the four tables below ``out`` from a flat CSV extract at ``path``.

    Each row of the extract is a current line, in any order.  Returns ``(table_name,
    row_count)`` read from the written tables.
    """
    lines = read_sales_csv(spark, path).checkpoint(eager=True)
    store_star(lines, out)
    return star_counts(spark, out)


def load_star_from_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current lines as a flat CSV extract, load the star from that file alone and join it again.

    The row count of each table is kept as the table ``row_counts``.  Returns one row
    per stored order item with its order, customer and product.
    """
    out = out or model_dir(spark, "star_from_csv", root)
    extract = current_lines(read_order_lines(spark, root)).select(*schemas.struct(schemas.FLAT_LINES).names)
    write_csv(extract, f"{out}/extract")
    write_table(load_star_csv(spark, f"{out}/extract", out), f"{out}/row_counts")
    return star.joined_items(read_star(spark, out))


def star_missing_parents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the star without the rows that its NOT NULL rules reject, and list the keys whose parent is missing."""
    out = out or model_dir(spark, "checked_star", root)
    write_star(star.without_null_fields(star.build_star(stage_current_lines(spark, root))), out)
    return quality.missing_parents(read_star(spark, out))


def star_counts(spark: SparkSession, out: str) -> DataFrame:
    """Row count of each stored star table."""
    return _counts(spark, {t: f"{out}/{t}" for t in STAR_TABLES}, "table_name", spark.read.parquet)


def register_star_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the star and expose it to SQL as ``customers``, ``products``, ``orders``, ``order_items``.

    Registering again replaces the earlier views.  Returns the ``COUNT(*)``
    each name gives through SQL.
    """
    out = out or model_dir(spark, "star", root)
    load_sales_star(spark, root, out)
    stored = read_star(spark, out)
    for name in STAR_TABLES:
        getattr(stored, name).createOrReplaceTempView(name)
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in STAR_TABLES)
    )


def validate_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every raw row against the schema's rules; write clean rows and a quarantine.

    Writes ``clean`` (raw rows that break no rule, exact repeats once) and
    ``quarantine`` (``order_id, product_name, received_at, rule``) below
    ``out`` and returns the stored quarantine.
    """
    out = out or output_dir(spark, "validation", root)
    flagged_path = f"{out}/_flagged"
    write_table(quality.flag_rules(read_order_lines(spark, root)), flagged_path)
    flagged = spark.read.parquet(flagged_path)
    write_table(quality.clean_rows(flagged), f"{out}/clean")
    write_table(quality.violations(flagged), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def clean_sales_extract(current: DataFrame) -> DataFrame:
    """Current lines in the twelve-column layout: region and category normalised,
    null discounts as 0, everything else unchanged."""
    return current.select(
        "order_id",
        "order_date",
        "customer_id",
        norm_text("region").alias("region"),
        "product_name",
        norm_text("category").alias("category"),
        "unit_price",
        "quantity",
        zero_if_null("discount_pct", "decimal(5,2)").alias("discount_pct"),
        "gross_amount",
        zero_if_null("discount_amount", "decimal(18,2)").alias("discount_amount"),
        "net_amount",
    )


def write_clean_sales_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current lines as CSV with a header, sorted by order date, order, product.

    The sort is a distributed range sort; part files in name order hold the
    rows in order.  Returns the rows read back from the written files, in
    the same order.
    """
    out = out or output_dir(spark, "clean_csv", root)
    path = f"{out}/sales"
    extract = clean_sales_extract(current_lines(read_order_lines(spark, root)))
    order = ("order_date", "order_id", "product_name")
    write_csv(extract, path, order_by=order)
    return read_sales_csv(spark, path).orderBy(*order)


def forecast_monthly_revenue(
    spark: SparkSession, root: str, out: str | None = None, horizon: int = 6, current: DataFrame | None = None
) -> DataFrame:
    """Forecast job: monthly history plus a fitted six-month Holt-Winters forecast, as CSV.

    Fails, naming the series, when a month between the first and last sale
    has no lines or there are fewer than 24 months.  ``current`` are the staged
    current lines of ``root``, if the caller has them.  Returns the stored rows.
    """
    out = out or model_dir(spark, "forecast", root)
    lines = normalized_lines(current or current_lines(read_order_lines(spark, root)))
    result = revenue_forecast(lines, (), horizon, dense=False)
    write_csv(result.select("month", "revenue", "type"), f"{out}/forecast", order_by=("month",))
    return read_result_csv(spark, f"{out}/forecast", "forecast")


def backtest_revenue_forecasts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refit each region's forecast at every past month and hold it against what was sold.

    Stores the forecasts and their mean absolute error per region and months ahead;
    returns the stored forecasts.
    """
    out = out or model_dir(spark, "backtest", root)
    lines = normalized_lines(current_lines(read_order_lines(spark, root)))
    series = series_arrays(monthly_revenue_dense(lines, ["region"]), ["region"])
    write_table(backtest.past_forecasts(series, ["region"]), f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    write_table(backtest.forecast_errors(forecasts, ["region"]), f"{out}/errors")
    return forecasts


def segment_customers_rfm(
    spark: SparkSession, root: str, out: str | None = None, current: DataFrame | None = None, rfm: DataFrame | None = None
) -> DataFrame:
    """Segmentation job: RFM per buyer, k-means on scaled features, labelled segments, as CSV.

    Also writes the per-segment profile (customers and mean recency,
    frequency and spend to 1 place) next to the segments.  ``current`` are the
    staged current lines of ``root`` and ``rfm`` the buyers' figures from them, if
    the caller has them.  Returns the stored segments.
    """
    out = out or model_dir(spark, "segments", root)
    if rfm is None:
        rfm = metrics.rfm_metrics(normalized_lines(current or current_lines(read_order_lines(spark, root))))
    segments = segmentation.segment_customers(rfm)
    write_csv(segments, f"{out}/segments", order_by=("customer_id",))
    stored = read_result_csv(spark, f"{out}/segments", "segments")
    write_csv(segmentation.segment_summary(stored), f"{out}/segment_profile")
    return stored


def export_bi(forecast: DataFrame, segments: DataFrame, out: str) -> None:
    """Write the two BI extracts: forecast with ``month`` as ``yyyy-MM-dd`` text, segments as stored."""
    extract = forecast.select(F.date_format("month", "yyyy-MM-dd").alias("month"), "revenue", "type")
    write_csv(extract, f"{out}/bi_forecast", order_by=("month",))
    write_csv(segments, f"{out}/bi_segments", order_by=("customer_id",))


def export_bi_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute and store the forecast and the segments, re-read them and write the BI extracts.

    Returns the rows of both extracts together: ``extract`` says which one a row
    is in, and the other one's columns are null.
    """
    out = out or output_dir(spark, "run", root)
    forecast_monthly_revenue(spark, root, out)
    segment_customers_rfm(spark, root, out)
    forecast, segments = read_result_csv(spark, f"{out}/forecast", "forecast"), read_result_csv(spark, f"{out}/segments", "segments")
    export_bi(forecast, segments, out)
    months = forecast.select(F.lit("bi_forecast").alias("extract"), F.date_format("month", "yyyy-MM-dd").alias("month"), "revenue", "type")
    buyers = segments.select(F.lit("bi_segments").alias("extract"), "*")
    return months.unionByName(buyers, allowMissingColumns=True)


def _extract_counts(spark: SparkSession, out: str, names) -> DataFrame:
    reader = spark.read.option("header", True).csv
    return _counts(spark, {n: f"{out}/{n}" for n in names}, "output_name", reader)


def run_all_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One batch run: star, forecast, segments and BI extracts, each replacing its earlier output.

    Nothing is skipped on a rerun, so a run that stopped part way and is
    started again ends with the same outputs.  Returns ``(output_name,
    row_count)`` for every written output.
    """
    out = out or output_dir(spark, "run", root)
    current = stage_current_lines(spark, root)
    load_sales_star(spark, root, out, current)
    forecast_monthly_revenue(spark, root, out, current=current)
    segment_customers_rfm(spark, root, out, current)
    export_bi(read_result_csv(spark, f"{out}/forecast", "forecast"), read_result_csv(spark, f"{out}/segments", "segments"), out)
    tables = star_counts(spark, out).withColumnRenamed("table_name", "output_name")
    extracts = _extract_counts(spark, out, ("forecast", "segments", "bi_forecast", "bi_segments"))
    return tables.unionByName(extracts)



# --- reports over the stored model outputs -----------------------------------------
# Like a dashboard, these read the stored forecast and segments, and build them
# when there are none for the present input files.


def _stored(spark: SparkSession, path: str) -> bool:
    """Whether a completed Spark write exists at ``path`` (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _stored_segments(spark: SparkSession, root: str, rfm: DataFrame | None = None) -> DataFrame:
    """The stored segments of ``root``; the segmentation job runs first, on ``rfm`` if given, if there are none for the present input."""
    out = model_dir(spark, "segments", root)
    if _stored(spark, f"{out}/segments"):
        return read_result_csv(spark, f"{out}/segments", "segments")
    return segment_customers_rfm(spark, root, out, rfm=rfm)


def _stored_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The stored forecast of ``root``; the forecast job runs first if there is none for the present input."""
    out = model_dir(spark, "forecast", root)
    if _stored(spark, f"{out}/forecast"):
        return read_result_csv(spark, f"{out}/forecast", "forecast")
    return forecast_monthly_revenue(spark, root, out)


def segment_history_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every buyer's segment at each month's end under the stored segments' model, and the one a month earlier.

    Stores the model (scaling, cluster means and labels), the customers' monthly sums,
    the history and, as ``moves``, how many customers went from one segment to another.
    """
    out = out or model_dir(spark, "segment_history", root)
    write_table(segment_history.customer_months(current_lines(read_order_lines(spark, root))), f"{out}/customer_months")
    months = spark.read.parquet(f"{out}/customer_months")
    write_table(segment_history.segment_model(_stored_segments(spark, root, segment_history.latest_rfm(months))), f"{out}/model")
    write_table(segment_history.segment_history(months, spark.read.parquet(f"{out}/model")), f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    write_table(segment_history.segment_moves(history), f"{out}/moves")
    return history


def rolling_year_kpis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store daily totals per region and category, and derive each month's trailing-year KPIs from them alone.

    ``operators.daily_totals.slice_totals`` answers any other slice from the stored table ``daily_totals``.
    """
    out = out or model_dir(spark, "daily_totals", root)
    write_table(daily_totals.daily_totals(normalized_lines(current_lines(read_order_lines(spark, root)))), f"{out}/daily_totals")
    return daily_totals.trailing_year_kpis(spark.read.parquet(f"{out}/daily_totals"))


def segment_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers and mean recency, frequency and spend per stored segment."""
    return segmentation.segment_summary(_stored_segments(spark, root))


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Customers per stored segment, largest first."""
    return segmentation.segment_counts(_stored_segments(spark, root))


def champions_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers labelled Champions."""
    return segmentation.customers_in_segment(_stored_segments(spark, root), "Champions")


def top_customers_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-spending customers within each stored segment."""
    return segmentation.top_customers_per_segment(_stored_segments(spark, root), 10)


def segment_share(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's share of segmented customers and of their spend."""
    return segmentation.segment_share(_stored_segments(spark, root))


def segment_sizes_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (region, segment), joining stored segments to the stored customers table."""
    out = model_dir(spark, "star", root)
    if not _stored(spark, f"{out}/customers"):
        load_sales_star(spark, root, out)
    return segmentation.segment_sizes_by_region(_stored_segments(spark, root), read_star(spark, out).customers)


def forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the stored forecast table summed by row type."""
    return forecast_summary(_stored_forecast(spark, root))


def forecast_summary(forecast: DataFrame, by: tuple[str, ...] = ("type",)) -> DataFrame:
    """Sum of forecast-table revenue by the given columns (``()`` sums all rows)."""
    return forecast.groupBy(*by).agg(F.round(F.sum("revenue"), 2).alias("revenue"))


def forecast_window(forecast: DataFrame, months: int = 6) -> DataFrame:
    """All actual rows plus the first ``months`` forecast rows (1 to 6), without refitting."""
    if not 1 <= months <= 6:
        raise ValueError("months must be between 1 and 6")
    actual = forecast.where(F.col("type") == "actual")
    first = forecast.where(F.col("type") == "forecast").orderBy("month").limit(months)
    return actual.unionByName(first)


def forecast_window_view(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Actual months plus the first ``months`` forecast months of the stored forecast."""
    return forecast_window(_stored_forecast(spark, root), months)
