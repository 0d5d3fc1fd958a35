"""Shards of equal weight in bytes, tokens and rows.

Rows with equal texts form a group and stay together, unless no shard has room
for the whole group. Groups are summed into a bounded
number of cells, large groups into cells of their own. The cells, whose number
depends only on that of the shards, are placed one after another, the heaviest
first, each on the shard where the dot product of its weight with what the
shard has left is highest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.bpe import token_count
from martlet.sources.store import checkpointed

WEIGHTS = ("bytes", "tokens", "rows")
CELLS_PER_SHARD = 256
#: A group heavier than this part of a shard is placed apart from the others. It is numbered in pieces of about half that weight, which go to different shards if none has room for them all.
LARGE = 1 / 8


def fitting(shares: np.ndarray, n_shards: int) -> np.ndarray:
    """Which groups find room for all their rows in one shard, the largest first. ``shares`` are their weights in parts of a shard."""
    left = np.ones((n_shards, shares.shape[1]))
    found = np.zeros(len(shares), bool)
    for i in np.lexsort((np.arange(len(shares)), -shares.max(1))):
        fits = (left >= shares[i]).all(1)
        if fits.any():
            left[np.where(fits, left @ shares[i], -np.inf).argmax()] -= shares[i]
            found[i] = True
    return found


def place(weights: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each row of ``weights`` (one column for each dimension).

    Where no shard has room in every dimension, the first is the one that must
    come out even: a shard that has got its part of it takes no more while others have not. What is heavier
    than such a part has a shard to itself, and the others share the rest.
    """
    total = weights.sum(0)
    part = np.where(total > 0, total, 1) / n_shards
    heavy, rest = np.sort(weights[:, 0])[::-1][: n_shards - 1], total[0]
    for alone, weight in enumerate(heavy):
        if weight <= rest / (n_shards - alone):
            break
        rest -= weight
        part[0] = rest / (n_shards - alone - 1) or 1
    shares = weights / part
    left = np.ones((n_shards, weights.shape[1]))
    shard = np.zeros(len(weights), np.int32)
    for i in np.lexsort((np.arange(len(weights)), -shares.max(1))):
        fits = (left >= shares[i]).all(1)
        if not fits.any():
            fits = left[:, 0] >= min(shares[i, 0], left[:, 0].max())
        shard[i] = np.where(fits, left @ shares[i], -np.inf).argmax()
        left[shard[i]] -= shares[i]
    return shard


def assign(docs: DataFrame, n_shards: int, keep: Sequence[str | Column], text: str = "text", key: str = "doc_id", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, ``size`` (bytes of the text and 8), ``shard`` and ``slot``.

    Slots count from 0 in each shard, without gaps, by cell and then by
    ``key``. A null text has no bytes and no tokens and groups with other nulls
    and empty texts. Tokens are those of the vocabulary in ``tokenizer_dir``, else
    in the folder that TOKENIZER_DIR names.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(*keep).alias("_kept_"), (F.octet_length(whole) + 8).cast("long").alias("bytes"), token_count(F.col(text), tokenizer_dir).alias("tokens"),
        F.xxhash64(whole).alias("group"), F.xxhash64(F.col(key).cast("string"), whole).alias("salt"), F.col(key).alias("key"),
    )
    rows = checkpointed(rows)
    sums = [F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("_kept_.*", F.col("bytes").alias("size"), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    parts = [(F.col(w) / F.lit(max(1, total[w]) / n_shards)).alias(w) for w in WEIGHTS]
    n_cells = n_shards * CELLS_PER_SHARD
    large = rows.groupBy("group").agg(*sums).select("group", *parts).where(F.greatest(*WEIGHTS) > LARGE).orderBy("group").toPandas()
    # At most 3 * n_shards / LARGE groups are large: in each dimension the parts of all groups add up to n_shards.
    shares = large[list(WEIGHTS)].to_numpy(float)
    count = np.ceil(shares.max(1, initial=0) / LARGE * 2).astype(int)
    first = n_cells + np.cumsum(count) - count
    unit = np.arange(n_cells + count.sum())
    unit[n_cells:] = np.where(np.repeat(fitting(shares, n_shards), count), np.repeat(first, count), unit[n_cells:])
    pieces = list(zip(large["group"].tolist(), first.tolist(), count.tolist()))
    apart = rows.sparkSession.createDataFrame(pieces, "group long, first int, pieces int")
    cell = F.coalesce(F.col("first") + F.pmod("salt", "pieces"), F.pmod("group", F.lit(n_cells))).cast("int")
    rows = rows.join(F.broadcast(apart), "group", "left").withColumn("cell", cell)
    cells = rows.groupBy("cell").agg(*sums).orderBy("cell").toPandas()
    cells["unit"] = unit[cells["cell"]]
    units = cells.groupby("unit")[list(WEIGHTS)].sum()
    cells["shard"] = cells["unit"].map(dict(zip(units.index, place(units.to_numpy(float), n_shards).tolist())))
    cells["first_slot"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    placed = rows.sparkSession.createDataFrame(cells[["cell", "shard", "first_slot"]].values.tolist(), "cell int, shard int, first_slot long")
    numbered = rows.selectExpr("*", "row_number() over (partition by cell order by key, salt) - 1 as _at_")
    return numbered.join(F.broadcast(placed), "cell").select("_kept_.*", F.col("bytes").alias("size"), "shard", (F.col("first_slot") + F.col("_at_")).cast("long").alias("slot"))
