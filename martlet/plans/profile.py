"""Column profiles of raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.keys import timestamp_text
from martlet.sources.tables import Sources

#: Binary logarithm of the cells in a sketch of distinct values: their number is off by less than 1 % in most cases.
SKETCH_SIZE = 14


def _text(value: Column, kind: T.DataType) -> Column:
    return timestamp_text(value) if isinstance(kind, T.TimestampType) else value.cast("string")


def table_profile(table: str, rows: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct values (from a sketch), smallest and largest value as text.

    All columns are profiled in one pass that sends a single row per task.
    """
    def profile(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        # Hashes, as the sketch takes neither every type nor empty strings.
        sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_SIZE))
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"), F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("distinct_values"),
            _text(F.min(c), field.dataType).alias("min_value"), _text(F.max(c), field.dataType).alias("max_value"),
        )

    return rows.agg(F.array(*[profile(f) for f in rows.schema]).alias("columns")).select(F.inline("columns"))


def source_profile(src: Sources, tables: Sequence[str]) -> DataFrame:
    """The profiles of all ``tables``."""
    return reduce(DataFrame.unionAll, [table_profile(t, src[t]) for t in tables])
