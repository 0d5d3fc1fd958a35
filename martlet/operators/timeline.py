"""Joins on time without comparing every fact with every period.

Both sides of such a join are merged into one time line per key, and each fact
takes what it needs from the entries before it. The cost is one sort per key,
however many periods there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def disjoint_periods(versions: DataFrame, key: str, start: str, end: str, value: str) -> DataFrame:
    """From versions that may overlap or leave gaps: ``key, start, value``, where a value holds until the next start of its key.

    A version is valid from ``start`` to ``end``, both days included; a null end
    is open. Where several are, the one with the latest start counts, then the
    largest ``value``. In a gap the value is null. Meant for dimensions: the
    versions of one key are compared with each other.
    """
    v = versions.select(F.col(key).alias("_key_"), F.col(start).alias("_start_"), F.col(end).alias("_end_"), F.col(value).alias("_value_"))
    starts = v.select("_key_", F.col("_start_").alias("_from_"))
    ends = v.where("_end_ is not null").select("_key_", F.date_add("_end_", 1).alias("_from_"))
    borders = starts.unionAll(ends).distinct().withColumnRenamed("_key_", "_border_key_")
    valid = (F.col("_key_") == F.col("_border_key_")) & (F.col("_start_") <= F.col("_from_")) & (F.col("_end_").isNull() | (F.col("_end_") >= F.col("_from_")))
    best = borders.join(v, valid, "left").groupBy("_border_key_", "_from_").agg(F.max(F.struct("_start_", "_value_")).alias("best"))
    return best.select(F.col("_border_key_").alias(key), F.col("_from_").alias(start), F.col("best._value_").alias(value))


def as_of(facts: DataFrame, periods: DataFrame, key: str, at: str, start: str, value: str) -> DataFrame:
    """``facts`` with the ``value`` of the last of ``periods`` of their key that starts at or before ``at``, or null if there is none.

    The facts of a key are sorted together, so sum them per key and time first
    where there may be very many.
    """
    columns = [F.col(c) for c in facts.columns]
    fact = facts.select(F.col(key).alias("_key_"), F.col(at).alias("_at_"), F.lit(1).alias("_kind_"), F.struct(*columns).alias("_fact_"))
    period = periods.select(F.col(key).alias("_key_"), F.col(start).alias("_at_"), F.lit(0).alias("_kind_"), F.struct(F.col(value).alias("value")).alias("_period_"))
    line = Window.partitionBy("_key_").orderBy("_at_", "_kind_")
    merged = fact.unionByName(period, allowMissingColumns=True).withColumn("_period_", F.last("_period_", ignorenulls=True).over(line))
    return merged.where("_kind_ = 1").select("_fact_.*", F.col("_period_.value").alias(value))


def between_marks(events: DataFrame, keys: Sequence[str], at: str, mark: Column, sums: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per marked event but the first of its ``keys``: the sums of ``sums`` since the mark before it, its own event included.

    ``events`` have one row per key and time. Of the earlier mark come
    ``previous_`` columns with its time and ``values``. Every event lies in one
    of these periods, or before the first or behind the last mark.
    """
    line = Window.partitionBy(*keys).orderBy(at)
    running = events.withColumns({f"_sum_{c}": F.sum(F.coalesce(c, F.lit(0))).over(line) for c in sums}).where(mark)
    previous = running.withColumns({f"previous_{c}": F.lag(c).over(line) for c in (at, *values)} | {f"_since_{c}": F.col(f"_sum_{c}") - F.lag(f"_sum_{c}").over(line) for c in sums})
    kept = [F.col(c) for c in (*keys, f"previous_{at}", at, *(x for v in values for x in (f"previous_{v}", v)))]
    return previous.where(F.col(f"previous_{at}").isNotNull()).select(*kept, *[F.col(f"_since_{c}").alias(c) for c in sums])
