"""Reading raw source tables and publishing results.

A source is addressed by logical name under a base location, one Parquet data
set per table (``<base>/<name>.parquet``). Reads always apply the declared
schema, so a changed column type fails at the scan instead of flowing into the
mart, and Parquet column pruning and filter pushdown stay intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.schemas import LOADED_TABLES, declared_schema


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, base: str, table: str, with_loaded_at: bool | None = None) -> DataFrame:
    """Scan raw table ``table`` under ``base`` with its declared schema.

    Fact and stock-count tables also carry ``loaded_at`` unless
    ``with_loaded_at=False``.
    """
    if with_loaded_at is None:
        with_loaded_at = table in LOADED_TABLES
    schema = declared_schema(table, with_loaded_at=with_loaded_at)
    return spark.read.schema(schema).parquet(table_path(base, table))


def read_as_found(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Scan a raw table with the schema stored in its files (for conformance checks)."""
    return spark.read.parquet(table_path(base, table))


class Sources:
    """Lazy access to the raw tables of one delivery location."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, table: str) -> DataFrame:
        return read_source(self.spark, self.base, table)

    def raw(self, table: str) -> DataFrame:
        return read_as_found(self.spark, self.base, table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view under ``name`` and return it unchanged."""
    df.createOrReplaceTempView(name)
    return df
