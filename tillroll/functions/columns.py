"""Column expressions: text normalisation, month starts, UTC dates and exact rounding.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_text(col: Column | str) -> Column:
    """Trim surrounding spaces and lower-case; null stays null.

    Region and category arrive as typed by people ("  Central", "PACIFIC");
    grouping on the normalised value makes case and padding irrelevant.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def month_start(col: Column | str) -> Column:
    """First day of the date's calendar month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def zero_if_null(col: Column | str, ddl_type: str) -> Column:
    """Null becomes 0 of the given type (the schema default of discount columns)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast(ddl_type))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_ratio_half_away(
    num: Column,
    den: Column,
    places: int = 2,
    num_scale: int = 2,
    den_scale: int = 0,
) -> Column:
    """``num / den`` rounded half away from zero to ``places``, from the exact quotient.

    Spark's decimal division first rounds the quotient to a fixed scale, and
    rounding that again can move a value that sits just below a half-way point.
    Here the quotient is done on integers instead:
    ``q = floor((2|a| + |b|) / (2|b|))`` with ``a`` and ``b`` scaled to whole
    numbers, and the sign applied afterwards.  Null when ``den`` is 0 or null.
    Returns ``decimal(38, places)``.
    """
    if num_scale > places + den_scale:
        raise ValueError("numerator has more decimals than the result can hold exactly")
    a = (F.abs(num) * F.lit(10 ** (places + den_scale))).cast("decimal(38,0)")
    b = (F.abs(den) * F.lit(10**den_scale)).cast("decimal(38,0)")
    top = (a * F.lit(2) + b).cast("decimal(38,0)")
    bottom = (b * F.lit(2)).cast("decimal(38,0)")
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = whole * F.signum(num).cast("decimal(1,0)") * F.signum(den).cast("decimal(1,0)")
    scaled = (signed / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(den != 0, scaled)
