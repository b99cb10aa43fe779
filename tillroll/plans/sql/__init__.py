"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file is a single ``SELECT`` over views named after the
raw tables (``order_lines``, ``customer_master``, ``product_catalog``).  The
tests run it in DuckDB over the same Parquet files and compare the rows with
the Spark report.  Exact half-away-from-zero rounding is written on integers
(``HUGEINT``) because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
