"""Keeping a bounded number of rows of a large relation, repeatably.

A plain ``LIMIT n`` in the middle of a plan lets every input partition send up
to ``n`` rows into a single task, so the cost grows with the partition count,
and which rows survive may change from one action to the next. ``cap_rows``
instead takes the first files that hold ``n`` rows, ranks their rows by a hash of
their content and keeps the ``n`` lowest:

1. one aggregation pass counts rows per bit length of their hash bucket (at
   most 40 groups, partially aggregated, so at most 40 small rows reach the
   driver);
2. the tightest threshold that still admits ``n`` rows filters the input where
   it is scanned, so only about ``n`` to ``2n`` candidate rows leave their tasks;
3. those candidates are ordered by hash and the first ``n`` are kept.

The same input always gives the same rows, each output row is a distinct
input row (repeated rows may all be kept), and no task ever holds more than
the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 40
_BUCKETS = 1 << _BITS


def _bucket(df: DataFrame, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(_BUCKETS))


def _first_files(df: DataFrame, n: int) -> DataFrame:
    """The rows of the first files, by name, that hold ``n`` rows. Rows are counted per file without reading a column."""
    if len(df.inputFiles()) < 2:
        return df
    path = F.col("_metadata.file_path")
    # Every file listed has a row, so n of them are enough.
    files = df.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("rows")).orderBy("path").limit(n).collect()
    taken, rows = [], 0
    for file in files:
        if rows >= n:
            break
        taken.append(file["path"])
        rows += file["rows"]
    return df.where(path.isin(taken))


def cap_rows(df: DataFrame, n: int | None, seed: int = 42) -> DataFrame:
    """Return ``min(n, count)`` rows of ``df``; all of ``df`` when ``n`` is None."""
    if n is None:
        return df
    if n < 0:
        raise ValueError("cap must be non-negative")
    df = _first_files(df, n)
    bucket = _bucket(df, seed)
    # Rows per bit length of their bucket: a bucket below 2**L has at most L bits.
    histogram = {
        r["bits"]: r["rows"]
        for r in df.groupBy(F.length(F.bin(bucket)).alias("bits")).agg(F.count(F.lit(1)).alias("rows")).collect()
    }
    total = sum(histogram.values())
    if total <= n:
        return df
    admitted, bits = 0, 0
    while admitted < n:
        bits += 1
        admitted += histogram.get(bits, 0)
    marked = df.withColumn("__cap_bucket", bucket)
    candidates = marked.where(F.col("__cap_bucket") < F.lit(1 << bits))
    order = [F.col("__cap_bucket")] + [F.col(c) for c in df.columns]
    return candidates.orderBy(*order).limit(n).drop("__cap_bucket")
