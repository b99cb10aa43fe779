"""A Parquet table that is replaced by new versions, with a ledger of applied batches.

Plain Parquet cannot be rewritten in place while it is being read, and a
crash half way through an overwrite would lose rows.  So every commit writes
a complete new version into a folder of its own and only then appends one
ledger row per applied batch.  The ledger is the commit point: a version
without ledger rows is ignored, and a batch whose name is in the ledger has
been applied.  Readers take the version of the highest commit number.

Folders:  ``<base>/versions/<commit id>/`` and ``<base>/ledger/``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LEDGER_SCHEMA = "batch string, version string, seq bigint, committed_at timestamp"


class VersionedTable:
    """Versioned Parquet table below ``base`` on shared storage."""

    def __init__(self, spark: SparkSession, base: str, schema: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema

    @property
    def ledger_path(self) -> str:
        return f"{self.base}/ledger"

    def ledger(self) -> DataFrame | None:
        """The ledger rows, or None before the first commit."""
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException:
            return None

    def _head(self):
        ledger = self.ledger()
        if ledger is None:
            return None
        row = ledger.agg(F.max_by("version", "seq").alias("version"), F.max("seq").alias("seq")).first()
        return None if row is None or row["version"] is None else row

    def current(self) -> DataFrame | None:
        """The latest committed version, or None if nothing was committed yet."""
        head = self._head()
        if head is None:
            return None
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(f"{self.base}/versions/{head['version']}")

    def applied(self) -> DataFrame | None:
        """Names of the batches already committed (one column ``batch``)."""
        ledger = self.ledger()
        return None if ledger is None else ledger.select("batch").distinct()

    def is_applied(self, batch: str) -> bool:
        ledger = self.ledger()
        return ledger is not None and not ledger.where(F.col("batch") == batch).isEmpty()

    def commit(self, df: DataFrame, batches: Sequence[str], sort_within: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new version and record ``batches`` as applied; returns the stored copy."""
        head = self._head()
        seq = 1 if head is None else int(head["seq"]) + 1
        version = f"{seq:08d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.base}/versions/{version}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(path)
        names = list(batches) or [f"commit-{version}"]
        entries = self.spark.createDataFrame([(b,) for b in names], "batch string").select(
            "batch",
            F.lit(version).alias("version"),
            F.lit(seq).cast("bigint").alias("seq"),
            F.current_timestamp().alias("committed_at"),
        )
        entries.coalesce(1).write.mode("append").parquet(self.ledger_path)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(path)


SET_LEDGER_SCHEMA = "batch string, table_name string, version string, seq bigint, committed_at timestamp"


class VersionedTableSet:
    """Several versioned Parquet tables committed together under one ledger.

    A commit writes a new version of every table it changes, then appends one
    ledger row per table with a shared commit number.  The ledger append is
    the commit point for all of them, so readers always see the tables as of
    the same batch, and a batch in the ledger is applied to every table.

    Folders:  ``<base>/<table>/<commit id>/`` and ``<base>/ledger/``.
    """

    def __init__(self, spark: SparkSession, base: str, schemas: dict[str, str]):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schemas = dict(schemas)

    def ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(SET_LEDGER_SCHEMA).parquet(f"{self.base}/ledger")
        except AnalysisException:
            return None

    def heads(self) -> dict[str, tuple[str, int]]:
        """Latest committed ``(version, seq)`` per table (one small row per table)."""
        ledger = self.ledger()
        if ledger is None:
            return {}
        rows = ledger.groupBy("table_name").agg(F.max_by("version", "seq").alias("version"), F.max("seq").alias("seq")).collect()
        return {r["table_name"]: (r["version"], int(r["seq"])) for r in rows}

    def current(self, name: str, heads: dict[str, tuple[str, int]] | None = None) -> DataFrame | None:
        """The committed version of table ``name``, or None before its first commit."""
        head = (self.heads() if heads is None else heads).get(name)
        if head is None:
            return None
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.base}/{name}/{head[0]}")

    def is_applied(self, batch: str) -> bool:
        ledger = self.ledger()
        return ledger is not None and not ledger.where(F.col("batch") == batch).isEmpty()

    def commit(self, frames: dict[str, DataFrame], batch: str, heads: dict[str, tuple[str, int]] | None = None) -> None:
        """Write a new version of each table in ``frames`` and record them all as ``batch``."""
        heads = self.heads() if heads is None else heads
        seq = max((s for _, s in heads.values()), default=0) + 1
        versions = {}
        for name, df in frames.items():
            version = f"{seq:08d}-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(f"{self.base}/{name}/{version}")
            versions[name] = version
        entries = self.spark.createDataFrame(
            [(batch, name, version) for name, version in versions.items()], "batch string, table_name string, version string"
        ).select("batch", "table_name", "version", F.lit(seq).cast("bigint").alias("seq"), F.current_timestamp().alias("committed_at"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.base}/ledger")
