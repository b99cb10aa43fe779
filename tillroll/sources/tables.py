"""Readers for the raw tables, stored star tables and stored model results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas


class Star(NamedTuple):
    """The four relational tables built from current order lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


# CSV text handling shared by every CSV read and write: keep spaces around
# values (product names may start or end with one) and quote with doubled quotes.
CSV_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# Null is written as nothing and empty text as "".  Spark reads both alike unless
# empty text gets a stand-in, which the reader turns back.
_EMPTY_TEXT = "\0empty"


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines, exactly as delivered (repeats, re-sends and nulls kept)."""
    return spark.read.schema(schemas.ORDER_LINES).parquet(table_path(root, "order_lines"))


def read_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """The shop's customer master (one row per known customer)."""
    return spark.read.schema(schemas.CUSTOMER_MASTER).parquet(table_path(root, "customer_master"))


def read_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog (one row per product currently sold; small, fixed size)."""
    return spark.read.schema(schemas.PRODUCT_CATALOG).parquet(table_path(root, "product_catalog"))


def _read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """CSV files with a header, read so that every text comes back as it was written.

    Parsing is strict: a malformed row fails the read instead of becoming nulls.
    Quoted texts may hold line breaks, so a file is read by one task.
    """
    rows = (
        spark.read.schema(ddl)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("emptyValue", _EMPTY_TEXT)
        .options(**CSV_TEXT_OPTIONS)
        .csv(path)
    )
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A flat sales extract (CSV with a header) in the twelve-column layout."""
    return _read_csv(spark, path, schemas.FLAT_LINES)


def read_star(spark: SparkSession, path: str) -> Star:
    """Scan the four stored star tables written by ``write_star``."""
    return Star(
        **{
            name: spark.read.schema(ddl).parquet(f"{path.rstrip('/')}/{name}")
            for name, ddl in schemas.STAR_SCHEMAS.items()
        }
    )


_RESULT_SCHEMAS = {"forecast": schemas.FORECAST, "segments": schemas.SEGMENTS}


def read_result_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a stored forecast (``kind="forecast"``) or segments table written as CSV."""
    if kind not in _RESULT_SCHEMAS:
        raise ValueError(f"unknown result kind {kind!r}; expected one of {sorted(_RESULT_SCHEMAS)}")
    return _read_csv(spark, path, _RESULT_SCHEMAS[kind])
