"""Left lookups of dimension attributes onto facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    columns: Sequence[str] | dict[str, str],
) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``fact`` where ``fact_key = dim_key``.

    Plain equality: a null or unknown key keeps the fact row with null
    attributes, and a key repeated in ``dim`` repeats the fact row once per
    match (dimensions are not deduplicated). ``columns`` may map dimension
    column names to output names.

    The planner chooses the join from its size estimate, and adaptive execution
    revises the choice from measured sizes (and splits skewed keys).
    """
    mapping = dict(columns) if isinstance(columns, dict) else {c: c for c in columns}
    key_alias = "__lookup_key"
    side = dim.select(F.col(dim_key).alias(key_alias), *[F.col(src).alias(dst) for src, dst in mapping.items()])
    key_col = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.join(side, key_col == side[key_alias], "left").drop(key_alias)
