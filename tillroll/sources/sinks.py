"""Writers.  Every write replaces earlier output, so a job that is stopped and
started again converges to the same stored result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.sources.tables import CSV_TEXT_OPTIONS, Star

# Texts may hold line breaks, so a CSV file can't be split when it is read.
CSV_ROWS_PER_FILE = 1_000_000


def write_table(df: DataFrame, path: str, sort_within: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    ``sort_within`` sorts rows inside each file (no global sort) so the Parquet
    min/max statistics let later scans skip row groups on those columns.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("overwrite").parquet(path)


def write_star(star: Star, path: str, tables: Sequence[str] = Star._fields) -> None:
    """Replace the star tables below ``path``: all four, or those named.

    ``orders`` is sorted by date inside each file, which plays the role of an
    index on order date for range filters.
    """
    base = path.rstrip("/")
    sorts = {"orders": ("order_date",), "order_items": ("order_id",)}
    for name in tables:
        write_table(getattr(star, name), f"{base}/{name}", sorts.get(name, ()))


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV part files with a header, replacing earlier output.

    With ``order_by`` the rows are range-partitioned and sorted, so reading the
    part files in name order gives the rows in that order without funnelling
    the data through one task.
    """
    if order_by:
        df = df.orderBy(*order_by)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .options(**CSV_TEXT_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
