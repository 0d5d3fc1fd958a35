"""URL filters: explicit rules first, then two character models for the URLs that no rule decides.

The URLs that the rules allow and those that they block each train a Markov
model of variable order over all of the table. Every order is smoothed towards
the next lower one, so rare contexts lean on shorter ones. A URL without a rule
is judged by the difference of its log-likelihoods under both models, divided
by its length and compared with a threshold calibrated on URLs that neither
model has seen.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.textarrays import mix

ORDER = 5
TABLE_BITS = 19
#: Weight of the lower order, in occurrences of the context.
SMOOTHING = 2.0
_CHUNK = 20_000


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    allowed: np.ndarray
    blocked: np.ndarray
    threshold: float = 0.0


def host_of(url: Column) -> Column:
    """From the first "://" up to "/", "?", "#" or the end, with A-Z in lower case; empty without "://"."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    ]
    return F.coalesce(*fits)


def _grams(urls: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per order: the table entry of each character with its context and that of the context alone; and where each URL begins."""
    texts = [b"\x02" * ORDER + (u or "").encode() + b"\x03" for u in urls]
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scored = np.ones(len(data), bool)
    scored[(bounds[:-1, None] + np.arange(ORDER)).ravel()] = False
    at = np.flatnonzero(scored)
    grams, contexts, code = [], [], np.zeros(len(data), np.uint64)
    entry = lambda codes, n: (mix(codes + np.uint64(n << 56)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    for n in range(ORDER):
        contexts.append(entry(code[at - 1], n + 100))
        code[n:] += data[: len(data) - n] << np.uint64(8 * n)
        grams.append(entry(code[at], n))
    return grams, contexts, np.concatenate([[0], np.cumsum(sizes - ORDER)])


def _log_likelihood(counts: np.ndarray, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
    chance = np.full(len(grams[0]), 1 / 256)
    for gram, context in zip(grams, contexts):
        chance = (counts[gram] + SMOOTHING * chance) / (counts[context] + SMOOTHING)
    return np.log(np.minimum(chance, 1))


def differences(model: UrlModel, urls: list[str | None]) -> np.ndarray:
    """Log-likelihood as an allowed URL less that as a blocked one, by character. A null URL counts as an empty one."""
    if not urls:
        return np.zeros(0)
    grams, contexts, bounds = _grams(urls)
    gap = _log_likelihood(model.allowed, grams, contexts) - _log_likelihood(model.blocked, grams, contexts)
    return np.add.reduceat(gap, bounds[:-1]) / np.diff(bounds)


def fit(judged: DataFrame, url: str = "url", verdict: str = "verdict") -> UrlModel | None:
    """Count all URLs of ``judged``, whose verdict is "allow" or "block"; None if either is missing.

    A tenth of the URLs, chosen by a hash, is left out of the counts and sets
    the threshold with the fewest mistakes.
    """
    rows = judged.where(F.col(url).isNotNull()).select(F.col(url).alias("url"), (F.col(verdict) == "allow").alias("allow"), (F.pmod(F.xxhash64(F.col(url)), F.lit(10)) == 0).alias("apart"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(at, _CHUNK)
                allow = np.array(part.column("allow").to_pylist(), bool)
                urls = np.array(part.column("url").to_pylist(), object)
                for kind in (0, 1):
                    own = urls[allow == bool(kind)].tolist()
                    if own:
                        grams, contexts, _ = _grams(own)
                        for entries in (*grams, *contexts):
                            totals[kind] += np.bincount(entries, minlength=1 << TABLE_BITS)
        kinds, entries = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"allow": kinds.astype(np.int32), "entry": entries.astype(np.int32), "n": totals[kinds, entries]})

    counts = rows.where(~F.col("apart")).mapInArrow(count, "allow int, entry int, n long").groupBy("allow", "entry").agg(F.sum("n").alias("n")).toArrow()
    kinds = counts.column("allow").to_numpy()
    if len(set(kinds.tolist())) < 2:
        return None
    table = np.zeros((2, 1 << TABLE_BITS), np.float32)
    table[kinds, counts.column("entry").to_numpy()] = counts.column("n").to_numpy()
    model = UrlModel(table[1], table[0])
    found = _score(rows.where("apart"), model, ["allow"], "url").groupBy("allow", F.round("difference", 2).alias("at")).count().collect()
    return UrlModel(table[1], table[0], _calibrated([(r["at"], r["allow"], r["count"]) for r in found]))


def _calibrated(histogram: list[tuple[float, bool, int]]) -> float:
    """The threshold with the smallest sum of both error rates; the middle one of equals."""
    totals = {kind: sum(n for _, a, n in histogram if a == kind) for kind in (True, False)}
    if not all(totals.values()):
        return 0.0
    cuts = sorted({at for at, _, _ in histogram})
    cuts = [cuts[0] - 0.01, *((a + b) / 2 for a, b in zip(cuts, cuts[1:])), cuts[-1] + 0.01]
    errors = [round(sum(n / totals[a] for at, a, n in histogram if (at > cut) != a), 9) for cut in cuts]
    best = [c for c, e in zip(cuts, errors) if e == min(errors)]
    return best[len(best) // 2]


def _score(rows: DataFrame, model: UrlModel, keep: list[str | Column], url: str) -> DataFrame:
    rows = rows.select(*keep, F.col(url).alias("_url_"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("difference", T.DoubleType())])
    broadcast = rows.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(at, _CHUNK)
                values = differences(broadcast.value, part.column("_url_").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(values)], names=[f.name for f in schema.fields])

    return rows.mapInArrow(apply, schema)


def judge(pages: DataFrame, rules: Sequence[Rule], keep: list[str | Column], url: str = "url") -> DataFrame:
    """One row per row of ``pages``: the ``keep`` columns, then ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``difference``.

    Where no rule fits, the models decide; if the rules leave either of them
    without a URL to learn from, everything undecided is allowed. A null URL has
    an empty host and path.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    names = [F.col(k) if isinstance(k, str) else k for k in keep]
    judged = pages.select(*names, F.col(url).alias("_address_"), host.alias("host"), path.alias("path")).withColumn("_found_", longest_rule(F.col("host"), F.col("path"), rules))
    model = fit(judged.where(F.col("_found_").isNotNull()).select(F.col("_address_").alias("url"), F.col("_found_.verdict").alias("verdict")))
    kept = [c for c in judged.columns if c not in ("_address_", "_found_")]
    columns = [*kept, F.col("_found_.rule").alias("rule"), F.col("_found_.verdict").alias("_ruled_")]
    scored = _score(judged, model, columns, "_address_") if model else judged.select(*columns, F.lit(0.0).alias("difference"))
    verdict = F.coalesce("_ruled_", F.when(F.col("difference") >= (model.threshold if model else 0.0), "allow").otherwise("block"))
    return scored.select(*kept, "rule", verdict.alias("verdict"), "difference")
