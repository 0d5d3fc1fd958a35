"""What each of some document filters removes, alone and in every order with the others.

Documents are counted by the set of filters that they fail. From these counts
follows, for every coalition of filters, how many documents it removes. The
removals of a filter, averaged over all orders, are its Shapley value. It comes
from the potential of Hart and Mas-Colell, one number for each coalition that is
defined by those of the coalitions with one filter less: a filter's value is the
potential of all filters less the potential without it. What a filter removes at
a step of an order is the difference between two coalitions.

Only counts leave the documents: at most one row for each part and set of
filters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import checkpointed

STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def removed_by(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from the documents ``counts`` by the exact set of filters that they fail. Sets are bit masks."""
    masks = np.arange(len(counts))
    return (masks[:, None] & masks[None, :] != 0).astype(np.int64) @ counts


def potentials(game: np.ndarray, scale: int) -> np.ndarray:
    """Potential of each coalition times ``scale``, which makes all of them whole if it is the factorial of the number of filters."""
    out = np.zeros(len(game), np.int64)
    for coalition in range(1, len(game)):
        members = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        out[coalition] = (scale * game[coalition] + sum(out[coalition ^ m] for m in members)) // len(members)
    return out


def steps(counts: np.ndarray, good: np.ndarray, toxic: np.ndarray, filters: str) -> list[tuple]:
    """Order, step and STEP_COLUMNS for each step of each order of ``filters``."""
    n, everything = len(filters), len(counts) - 1
    removed, good_removed, toxic_removed = map(removed_by, (counts, good, toxic))
    orders = math.factorial(n)
    potential = potentials(removed, orders)
    rows = []
    for order in permutations(range(n)):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            own, after = 1 << i, before | 1 << i
            here = removed[after] - removed[before]
            rows.append((
                name, step, counts.sum() - removed[after], here, removed[own] - here, removed[everything] - removed[everything ^ own],
                good_removed[after] - good_removed[before], toxic_removed[after] - toxic_removed[before], potential[everything] - potential[everything ^ own],
            ))
            before = after
    return rows


def is_copy(rows: DataFrame, key: str, digest: str, name: str) -> DataFrame:
    """``rows`` with ``name``: whether a row with a smaller key has the same digest. A row without a key has no such row.

    The first row of each digest is found by an aggregation and looked up by key
    and digest, so that rows with one digest are never gathered.
    """
    firsts = rows.groupBy(F.col(digest).alias("_digest_")).agg(F.min(key).alias("_first_")).where("_first_ is not null")
    joined = rows.join(firsts, (F.col(key) == F.col("_first_")) & (F.col(digest) == F.col("_digest_")), "left")
    return joined.select(*rows.columns, (F.col("_first_").isNull() & F.col(key).isNotNull()).alias(name))


def audit(failures: DataFrame, filters: str, part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """Per part, order of the filters and step: STEP_COLUMNS. ``filters`` has one letter for each.

    failures: one row per document with its part, whether it is good or toxic
    (null: not known to be) and a boolean column for each letter (null: it
    passes). A part without documents has no rows.
    """
    bits = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    ones = lambda c: F.count(F.when(F.col(c), 1)).alias(c)
    counted = failures.select(F.col(part).alias("part"), bits.alias("failed"), F.col(good).alias("good"), F.col(toxic).alias("toxic"))
    counted = counted.groupBy("part", "failed").agg(F.count("*").alias("n"), ones("good"), ones("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    kind = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(c, pa.int64()) for c in STEP_COLUMNS]])

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, sets in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist()):
                table = np.zeros((3, 1 << len(filters)), np.int64)
                for s in sets:
                    table[:, s["failed"]] = s["n"], s["good"], s["toxic"]
                columns = [[name] * math.factorial(len(filters)) * len(filters), *zip(*steps(*table, filters))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    return parts.mapInArrow(play, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'int' if f.type == pa.int32() else 'long'}" for f in kind))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``part`` (its source, empty if it has none), ``good``, ``toxic``, and whether it fails five filters.

    A: fewer than 50 words. B: under 65 % of the words are distinct. C: over 5 %
    of the characters are capital letters from A to Z. D: one of the characters
    # $ % & * | occurs. E: a document with a smaller id has the same text. A null
    text is an empty one. Several labels of a document count as one that has all
    their marks.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    read = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), words.alias("words"),
        (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text)).alias("C"), text.rlike(r"[#$%&*|]").alias("D"),
    )
    found = checkpointed(read.select(
        "doc_id", "part", "digest", (F.size("words") < 50).alias("A"), (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"), "C", "D",
    ))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id_")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return is_copy(found, "doc_id", "digest", "E").join(marks, F.col("doc_id") == F.col("_id_"), "left").drop("digest", "_id_")
