"""Rows of a large table chosen by a list of ids that is usually short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import checkpointed

#: So many rows of one or two integers take a few dozen MB in a broadcast. More of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, stored, with a broadcast hint if there are ``most`` at most. By default they hold a few integers each."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def restricted(rows: DataFrame, ids: DataFrame, how: str = "left_semi", key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is in the first column of ``ids`` (or is not, for "left_anti"), without a shuffle of ``rows`` as long as the ids are few."""
    ids = small_side(ids.select(F.col(ids.columns[0]).alias("_id_")).distinct())
    return rows.join(ids, F.col(f"`{key}`") == F.col("_id_"), how)
