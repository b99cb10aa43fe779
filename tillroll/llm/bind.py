"""Names a column's value for use inside the functions of higher-order expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column | str, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row.

    Spark may merge a projection into the next one.  An array that a function looks
    up for each element would then be built anew for each; a bound one is not.
    """
    return F.transform(F.array(value), lambda bound: use(bound))[0]
