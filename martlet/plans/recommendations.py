"""Item recommendations learned from who bought what.

Spark's alternating least squares finds a vector for each customer and item
whose products are high where the customer bought the item. The item vectors are
then laid against the customers in blocks of bounded size, and each customer
keeps only the best items so far; scores of all pairs never exist together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.ranking import add_positions
from martlet.plans.channels import sales_lines
from martlet.sources.store import checkpointed
from martlet.sources.tables import Sources

#: Items whose vectors a task holds at once, and customers scored against them at once.
ITEM_BLOCK = 50_000
CUSTOMER_BLOCK = 128
RANK, ITERATIONS, CONFIDENCE = 16, 8, 20.0

_BEST = "array<struct<score:double,item_sk:bigint>>"


def purchases(src: Sources) -> DataFrame:
    """Every customer and item that the customer bought in any channel, once."""
    return sales_lines(src, ["buyer_sk", "item_sk"]).where("buyer_sk is not null").select(
        F.col("buyer_sk").alias("customer_sk"), "item_sk").distinct()


def taste_vectors(pairs: DataFrame, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """``customer_sk, features`` and ``item_sk, features`` learned from ``pairs``."""
    numbered = {}
    for key in ("customer_sk", "item_sk"):  # the learner takes 32-bit ids
        ids = add_positions(pairs.select(key).distinct(), [F.col(key)])
        numbered[key] = checkpointed(ids.select(key, F.col("position").cast("int").alias(f"{key}_id")))
    rated = pairs.join(numbered["customer_sk"], "customer_sk").join(numbered["item_sk"], "item_sk")
    learner = ALS(rank=RANK, maxIter=ITERATIONS, implicitPrefs=True, alpha=CONFIDENCE, regParam=0.1, seed=seed,
                  userCol="customer_sk_id", itemCol="item_sk_id", ratingCol="bought")
    model = learner.fit(checkpointed(rated.select("customer_sk_id", "item_sk_id", F.lit(1.0).alias("bought"))))
    return tuple(
        factors.join(numbered[key], F.col("id") == F.col(f"{key}_id")).select(key, "features")
        for key, factors in (("customer_sk", model.userFactors), ("item_sk", model.itemFactors)))


def best_unbought(customers: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``customer_sk, rank, item_sk, score`` of the ``n`` items with the highest score that a customer has not bought.

    customers: ``customer_sk, features, bought`` (a list of items); items:
    ``item_sk, features``. Equal scores are ranked by item.
    """
    items = checkpointed(items)
    blocks = -(-items.count() // ITEM_BLOCK)
    found = customers.select("customer_sk", "features", "bought", F.from_json(F.lit("[]"), _BEST).alias("best"))
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_sk"), F.lit(blocks)) == i).orderBy("item_sk").toArrow()
        keys = own.column("item_sk").to_numpy()
        vectors = np.array(own.column("features").to_pylist(), np.float32).reshape(len(keys), -1)
        block = items.sparkSession.sparkContext.broadcast((keys, vectors))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, CUSTOMER_BLOCK):
                    yield _with_block(batch.slice(at, CUSTOMER_BLOCK), *block.value, n)

        found = found.mapInArrow(search, found.schema)
    ranked = found.select("customer_sk", F.posexplode("best").alias("place", "found"))
    return ranked.select("customer_sk", (F.col("place") + 1).alias("rank"), "found.item_sk", "found.score")


def _with_block(customers: pa.RecordBatch, keys: np.ndarray, vectors: np.ndarray, n: int) -> pa.RecordBatch:
    """``customers`` whose ``best`` also consider the items of one block."""
    if not len(keys):
        return customers
    scores = np.array(customers.column("features").to_pylist(), np.float32) @ vectors.T
    best = []
    for own, bought, before in zip(scores, customers.column("bought"), customers.column("best").to_pylist()):
        known = bought.values.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(keys, known), len(keys) - 1)
        own[at[keys[at] == known]] = -np.inf
        top = np.argpartition(-own, n)[:n] if len(own) > n else np.arange(len(own))
        more = [{"score": float(own[i]), "item_sk": int(keys[i])} for i in top if own[i] > -np.inf]
        best.append(sorted(before + more, key=lambda x: (-x["score"], x["item_sk"]))[:n])
    return pa.RecordBatch.from_arrays([*customers.columns[:3], pa.array(best, customers.schema.field("best").type)], schema=customers.schema)


def recommend(pairs: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` items for each customer in ``pairs`` that the customer has not bought; none for who bought everything.

    A customer's own items are gathered in one row, which the number of items bounds.
    """
    pairs = checkpointed(pairs)
    if pairs.isEmpty():
        return pairs.select("customer_sk", F.lit(0).alias("rank"), "item_sk", F.lit(0.0).alias("score"))
    tastes, items = taste_vectors(pairs)
    bought = pairs.groupBy("customer_sk").agg(F.collect_list("item_sk").alias("bought"))
    return best_unbought(tastes.join(bought, "customer_sk"), items, n)


def item_recommendations(src: Sources, n: int = 10) -> DataFrame:
    """``n`` items for every buying customer, learned from all purchases."""
    return recommend(purchases(src), n)
