"""Dashboard filters: the slice predicate and the values a filter can take."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import norm_text


def _as_date(value: str | date) -> Column:
    return F.lit(value if isinstance(value, date) else date.fromisoformat(value))


def _in_list(col: str, values: Sequence[str] | None) -> Column | None:
    if values is None:
        return None
    wanted = sorted({v.strip(" ").lower() for v in values})
    if not wanted:
        return F.lit(False)
    # A null value gives null here, and where() drops it: null matches no list.
    return norm_text(col).isin(wanted)


def slice_condition(
    start: str | date | None = None,
    end: str | date | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> Column:
    """Predicate of a dashboard slice.

    Dates are inclusive bounds on ``order_date``; region and category are
    compared after trimming and lower-casing.  ``None`` means no restriction
    and an empty list matches nothing.
    """
    parts: list[Column] = []
    if start is not None:
        parts.append(F.col("order_date") >= _as_date(start))
    if end is not None:
        parts.append(F.col("order_date") <= _as_date(end))
    for col, values in (("region", regions), ("category", categories)):
        cond = _in_list(col, values)
        if cond is not None:
            parts.append(cond)
    cond = F.lit(True)
    for part in parts:
        cond = cond & part
    return cond


def filter_sales(
    lines: DataFrame,
    start: str | date | None = None,
    end: str | date | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the lines inside a slice (see ``slice_condition``).

    The slice applies to lines: an order counts if any of its lines is kept,
    with only the kept lines' revenue.  On a stored current-lines table the
    date bounds reach the Parquet scan as pushed filters.
    """
    return lines.where(slice_condition(start, end, regions, categories))


def filter_choices(lines: DataFrame) -> DataFrame:
    """``(field, value)`` rows: first and last order date, distinct regions and categories.

    Regions and categories are normalised; nulls and spelling variants add no rows.
    """
    span = lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    dates = span.select(
        F.inline(
            F.array(
                F.struct(F.lit("first_date").alias("field"), F.date_format("first", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("last_date").alias("field"), F.date_format("last", "yyyy-MM-dd").alias("value")),
            )
        )
    ).where(F.col("value").isNotNull())
    values = [
        lines.select(F.lit(field).alias("field"), norm_text(field).alias("value")).where(F.col("value").isNotNull()).distinct()
        for field in ("region", "category")
    ]
    return dates.unionByName(values[0]).unionByName(values[1]).orderBy("field", "value")
