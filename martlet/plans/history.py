"""Run stamps, their type-2 snapshots, and seed loading."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.keys import instant, surrogate_key, timestamp_text
from martlet.operators.scd import SnapshotError, empty_history, snapshot
from martlet.sources.store import VersionedTable


def stamp_run(df: DataFrame, key_cols: Sequence[str], run_at: dt.datetime, run_id: int = -1) -> DataFrame:
    """Add the build time, the run id and a hashed key of (key columns, build time, run id).

    ``run_at`` is given once per run (never read from the clock per row), so
    every row of one build carries the same time and two builds at different
    times never share a key.
    """
    built = df.withColumns({
        "model_built_at": instant(run_at),
        "run_id": F.lit(run_id).cast("long"),
    })
    return built.withColumn(
        "unique_key", surrogate_key(*key_cols, timestamp_text("model_built_at"), F.col("run_id"))
    )


def numbered_rows(spark: SparkSession, n: int = 10) -> DataFrame:
    """The numbers 0 to n-1 as a ``number`` column, the table the original run stamp is built on."""
    return spark.range(n).select(F.col("id").alias("number"))


def snapshot_into(table: VersionedTable, source: DataFrame, key_cols: Sequence[str], check_cols: Sequence[str],
                  run_at: dt.datetime) -> DataFrame:
    """Apply one snapshot run to the history stored in ``table`` and commit it as a new version.

    Refuses a ``run_at`` earlier than the last committed run. Re-running the
    last run (for instance after a stop right after its commit) inserts no key
    twice.
    """
    head = table.latest()
    history = table.read() if head else empty_history(source.schema, source.sparkSession)
    if head and head[2]:
        last = dt.datetime.fromisoformat(head[2])
        if run_at < last:
            raise SnapshotError(f"run at {run_at} is earlier than the last run at {last}")
    new = snapshot(history, source, key_cols, check_cols, run_at)
    table.commit(new, mark=run_at.isoformat())
    return table.read()


def load_seed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a seed CSV with a header line under a declared schema.

    Quoted fields may hold commas, quotes and line breaks; an empty unquoted
    field is null; text is kept as written (no trimming).
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

