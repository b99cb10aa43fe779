"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillroll.functions.columns import (
    month_start,
    norm_text,
    ratio_or_null,
    round_ratio_half_away,
    utc_date,
    zero_if_null,
)

__all__ = [
    "month_start",
    "norm_text",
    "ratio_or_null",
    "round_ratio_half_away",
    "utc_date",
    "zero_if_null",
]
