"""Stored tables on plain Parquet: full rebuilds and versioned histories.

Plain Parquet has no transactions, so a table that is both read and rewritten
(a history, a merged ledger) is kept as a series of immutable versions. Each
version is written to its own new directory; only after that write commits is
a row appended to the table's manifest (itself a small Parquet data set). A
reader takes the newest version named in the manifest, so a job that stops
half way leaves nothing visible and a restart simply writes again. There is a
single writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("mark", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, with its lineage cut."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint(eager=True)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the storage root for one table or stream."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed now, written to a new folder under the storage root and read back."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Rebuild the table at ``path`` in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing at all; a table that cannot be read is an error."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    """A table kept as immutable versions plus a manifest of committed ones."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.manifest_path = f"{self.location}/_manifest"

    def manifest(self) -> DataFrame:
        df = try_read(self.spark, self.manifest_path, MANIFEST_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def latest(self) -> tuple[int, str, str] | None:
        """(version, path, mark) of the newest committed version, if any."""
        row = self.manifest().orderBy(F.desc("version")).first()
        return None if row is None else (row["version"], row["path"], row["mark"])

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(head[1])

    def commit(self, df: DataFrame, mark: str = "", partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version, then record it; returns the version number."""
        head = self.latest()
        version = 1 if head is None else head[0] + 1
        path = f"{self.location}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        overwrite_table(df, path, partition_by)
        entry = self.spark.createDataFrame(
            [(version, path, mark, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version
