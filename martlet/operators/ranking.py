"""Ranks and positions over a whole relation without a single-task sort.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task. :func:`add_positions` instead range-partitions the rows on the order
keys, numbers them inside each partition, and adds to each partition the row
count of the partitions before it (one small row per partition reaches the
driver). The order keys must make the order total (end with a unique key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def add_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``."""
    spark = df.sparkSession
    # Stored once: the borders of the ranges come from a sample, so a second evaluation could number the rows differently.
    ordered = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("long"), _LOCAL_BITS))
    )
    sizes = sorted((r["__pid"], r["n"]) for r in ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __offset long")
    return (
        ordered.join(F.broadcast(offset_df), "__pid")
        .withColumn(name, F.col("__offset") + F.col("__local") + F.lit(1))
        .drop("__pid", "__local", "__offset")
    )


def ntile_score(position: Column, total: Column | int, tiles: int = 5) -> Column:
    """Score 1..tiles from a 1-based position among ``total``: 1 + floor(tiles * (position - 1) / total)."""
    total_col = F.lit(total) if isinstance(total, int) else total
    return (F.lit(1) + F.floor(F.lit(tiles) * (position - 1) / total_col)).cast("int")
