"""Bounded samples of rows, for a look at a large table. The classifiers learn from all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """About ``limit`` rows at most (all, where there are no more), chosen by a hash of ``key``: the same rows in every run.

    Rows with the same key are taken or left together, so the bound needs a key
    that few rows share.
    """
    n = rows.count()
    if n <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * limit / n))
