"""Type-2 history: row versions with validity intervals (check strategy).

A history holds the source columns plus ``scd_id``, ``updated_at``,
``valid_from`` and ``valid_to`` (null while a version is open). Applying a run
at time ``t`` to a source:

* a key new to the history opens a version (``valid_from = updated_at = t``);
* a key whose checked columns differ from its open version (null against a
  value differs, null equals null) closes that version at ``t`` and opens a
  new one;
* a key whose checked columns are equal changes nothing, even when other
  columns differ;
* a key missing from the source stays open.

:func:`apply_runs` applies any number of successive runs in one distributed
pass: per key, the open version and the run rows are ordered by run time and a
new version starts wherever the checked values change. The result equals
applying the runs one at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.keys import KEY_SEPARATOR, from_micros, instant, micros

SCD_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")

# Text form of the run time inside ``scd_id``.
SCD_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


class SnapshotError(ValueError):
    """A run that would corrupt the history (bad keys, conflicting rows, time going back)."""


def scd_id(key_cols: Sequence[str], at: Column, ts_format: str = SCD_TIMESTAMP_FORMAT) -> Column:
    """MD5 hex of the key parts joined by ``-``, then ``|`` and the run time as text."""
    key_text = F.concat_ws(KEY_SEPARATOR, *[F.col(c).cast("string") for c in key_cols])
    return F.md5(F.concat_ws("|", key_text, F.date_format(at, ts_format)))


def empty_history(source_schema: T.StructType, spark) -> DataFrame:
    schema = T.StructType(
        list(source_schema.fields)
        + [
            T.StructField("scd_id", T.StringType()),
            T.StructField("updated_at", T.TimestampType()),
            T.StructField("valid_from", T.TimestampType()),
            T.StructField("valid_to", T.TimestampType()),
        ]
    )
    return spark.createDataFrame([], schema)


def _check_runs(runs: DataFrame, key_cols: Sequence[str], check_cols: Sequence[str], run_col: str) -> None:
    """Reject null keys and keys with two different checked values in one run (one aggregation)."""
    per_key = (
        runs.select(*key_cols, run_col, *check_cols)
        .dropDuplicates()
        .groupBy(*key_cols, run_col)
        .count()
    )
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | F.col(c).isNull()
    bad = per_key.agg(
        F.count(F.when(null_key, 1)).alias("null_keys"),
        F.count(F.when(F.col("count") > 1, 1)).alias("conflicts"),
    ).first()
    if bad["null_keys"]:
        raise SnapshotError(f"{bad['null_keys']} source keys are null")
    if bad["conflicts"]:
        raise SnapshotError(f"{bad['conflicts']} keys have more than one value of the checked columns in a run")


def last_run_at(history: DataFrame) -> dt.datetime | None:
    """The latest run in ``history``, in UTC and without a zone."""
    last = history.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    return None if last is None else from_micros(last)


def apply_runs(
    history: DataFrame,
    runs: DataFrame,
    key_cols: Sequence[str],
    check_cols: Sequence[str],
    run_col: str = "run_at",
    ts_format: str = SCD_TIMESTAMP_FORMAT,
    validate: bool = True,
) -> DataFrame:
    """The history after applying every run in ``runs`` (rows tagged with ``run_col``).

    ``runs`` has the source columns plus ``run_col``; identical repeats within
    a run count once, and a key must have one set of checked values per run.
    Every run must be later than the history's latest run.
    """
    source_cols = [c for c in runs.columns if c != run_col]
    if validate:
        _check_runs(runs, key_cols, check_cols, run_col)
    w = Window.partitionBy(*key_cols).orderBy(run_col)

    # One row per key and run: identical repeats count once; among rows equal on
    # the checked columns but differing elsewhere, any one is kept.
    run_rows = runs.dropDuplicates([*key_cols, run_col]).withColumn("__prior", F.lit(False))

    opened = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    prior = opened.select(*source_cols, F.col("valid_from").alias(run_col), F.lit(True).alias("__prior"),
                          "scd_id", "updated_at", "valid_from")

    stacked = prior.unionByName(
        run_rows.select(
            *source_cols,
            run_col,
            "__prior",
            F.lit(None).cast("string").alias("scd_id"),
            F.lit(None).cast("timestamp").alias("updated_at"),
            F.lit(None).cast("timestamp").alias("valid_from"),
        )
    )
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    same_as_prev = F.lit(True)
    for c in check_cols:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = stacked.withColumn("__starts", F.col("__prior") | ~has_prev | ~same_as_prev).where("__starts")
    # A version ends where the next version of its key starts.
    versions = starts.withColumn("__next", F.lead(run_col).over(w))
    out = versions.select(
        *source_cols,
        F.when(F.col("__prior"), F.col("scd_id")).otherwise(scd_id(key_cols, F.col(run_col), ts_format)).alias("scd_id"),
        F.when(F.col("__prior"), F.col("updated_at")).otherwise(F.col(run_col)).alias("updated_at"),
        F.when(F.col("__prior"), F.col("valid_from")).otherwise(F.col(run_col)).alias("valid_from"),
        F.col("__next").cast("timestamp").alias("valid_to"),
    )
    return closed.select(*source_cols, *SCD_COLUMNS).unionByName(out)


def openings(opened: DataFrame, runs: DataFrame, key_cols: Sequence[str], check_cols: Sequence[str],
             run_col: str = "run_at") -> DataFrame:
    """The rows of ``runs`` that open a version: their key is new, or its checked values differ from those before.

    opened: the versions that the history has opened so far, with the same
    columns. Of rows that repeat a key in a run, one counts.
    """
    columns = [*key_cols, *check_cols, run_col]
    values = F.struct(*check_cols)
    last = opened.groupBy(*key_cols).agg(F.max_by(values, run_col).alias("__values"), F.max(run_col).alias(run_col))
    new = runs.groupBy(*key_cols, run_col).agg(F.first(values).alias("__values"))
    stacked = last.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)))
    line = Window.partitionBy(*key_cols).orderBy(run_col)
    changed = ~F.col("__values").eqNullSafe(F.lag("__values").over(line))
    return stacked.withColumn("__changed", changed).where("__new and __changed").select(*key_cols, "__values.*", run_col).select(*columns)


def history_of(opened: DataFrame, key_cols: Sequence[str], run_col: str = "run_at") -> DataFrame:
    """The history whose versions were opened by ``opened``: each lasts until the next one of its key."""
    line = Window.partitionBy(*key_cols).orderBy(run_col)
    return opened.select(
        *[c for c in opened.columns if c != run_col], scd_id(key_cols, F.col(run_col)).alias("scd_id"),
        F.col(run_col).alias("updated_at"), F.col(run_col).alias("valid_from"), F.lead(run_col).over(line).alias("valid_to"))


def snapshot(
    history: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    check_cols: Sequence[str],
    run_at: dt.datetime,
    ts_format: str = SCD_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Apply one run of ``source`` at ``run_at`` to ``history``; refuses a run earlier than the last."""
    last = last_run_at(history)
    if last is not None and micros(run_at) < micros(last):
        raise SnapshotError(f"run at {run_at} is earlier than the last run at {last}")
    runs = source.withColumn("run_at", instant(run_at))
    if last is not None and micros(run_at) == micros(last):
        # Repeating the latest run: only keys absent from the history can be new.
        return _repeat_latest(history, runs, key_cols, check_cols, ts_format)
    return apply_runs(history, runs, key_cols, check_cols, "run_at", ts_format)


def _repeat_latest(history, runs, key_cols, check_cols, ts_format):
    # Checked values compared against the version opened by that same run
    # change nothing; a key the history lacks is still inserted.
    opened = history.where(F.col("valid_to").isNull()).select(*key_cols)
    new_keys = runs.join(opened, list(key_cols), "left_anti")
    return apply_runs(history, new_keys, key_cols, check_cols, "run_at", ts_format)
