"""Joins on a time line against plain loops, the ledger against its sources, and learned recommendations."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.jobs import ledger, reports
from martlet.operators.timeline import as_of, between_marks, disjoint_periods
from martlet.plans import recommendations
from martlet.sources.tables import Sources


def test_as_of_join_with_overlaps_gaps_and_open_ends(spark):
    rng, day = random.Random(2), lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    versions = []
    for key in "abcd":
        for _ in range(rng.randint(1, 6)):
            start = rng.randrange(30)
            versions.append((key, len(versions), day(start), None if rng.random() < 0.2 else day(start + rng.randrange(-1, 12))))
    facts = [(key, day(n), n) for key in "abcde" for n in range(45)] * 2
    v = spark.createDataFrame(versions, "key string, sk long, start date, end date")
    periods = disjoint_periods(v, "key", "start", "end", "sk")
    found = as_of(spark.createDataFrame(facts, "key string, day date, n int"), periods, "key", "day", "start", "sk")

    def valid(key, at):
        return max(((s, sk) for k, sk, s, e in versions if k == key and s <= at and (e is None or e >= at)), default=(None, None))[1]

    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((k, d, n, valid(k, d)) for k, d, n in facts), key=repr)


def test_periods_between_counts_neither_overlap_nor_leave_gaps(spark):
    rng = random.Random(3)
    rows = [(k, at, rng.choice([None, None, 5, 6]), rng.choice([None, 1, 2, 3])) for k in range(6) for at in range(40) if rng.random() < 0.7]
    events = spark.createDataFrame(rows, "k long, at long, level int, moved int")
    found = between_marks(events, ["k"], "at", F.col("level").isNotNull(), ["moved"], ["level"]).collect()
    by_key = defaultdict(list)
    for r in sorted(found):
        by_key[r.k].append(r)
        assert r.moved == sum(m or 0 for k, at, _, m in rows if k == r.k and r.previous_at < at <= r.at)
    for k, periods in by_key.items():
        marks = [at for key, at, level, _ in rows if key == k and level is not None]
        assert [(p.previous_at, p.at) for p in periods] == list(zip(marks, marks[1:]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_and_sources_are_reconciled(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    found = ledger.ledger_reconciliation(spark, base).collect()
    src = Sources(spark, base)
    kinds = defaultdict(list)
    for r in found:
        kinds[r.transaction_type].append(r)
        assert r.ledger_rows >= r.source_rows
        assert (r.status == "ok") == ((r.source_rows, r.source_amount) == (r.ledger_rows, r.ledger_amount))
    assert len({(r.transaction_type, r.transaction_date) for r in found}) == len(found)
    for table, kind in (("store_sales", "store_sale"), ("catalog_returns", "catalog_return")):
        assert sum(r.source_rows for r in kinds[kind]) == src[table].count()
    assert all(r.ledger_amount == 0 for r in kinds["catalog_return"])


def test_shares_and_levels_add_up(spark, data_dir):
    base = f"{data_dir}/odd"
    shares = defaultdict(float)
    for r in reports.returns_reason_mix(spark, base).where("share is not null").collect():
        shares[r.month, r.channel] += r.share
    assert shares and all(abs(s - 1) < 1e-9 for s in shares.values())
    levels = reports.outlet_profit_report(spark, base).groupBy("level").agg(*[F.sum(c) for c in ("sales", "returns", "profit")]).collect()
    assert len(levels) == 3 and len({tuple(r)[1:] for r in levels}) == 1


def test_best_unbought_items_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "ITEM_BLOCK", 7)
    monkeypatch.setattr(recommendations, "CUSTOMER_BLOCK", 4)
    rng = np.random.default_rng(1)
    items, people = rng.normal(size=(30, 3)).astype(np.float32), rng.normal(size=(25, 3)).astype(np.float32)
    bought = [sorted(rng.choice(30, rng.integers(1, 30), replace=False).tolist()) for _ in people]
    bought[0], bought[1] = list(range(30)), list(range(27))
    customers = spark.createDataFrame([(i, f.tolist(), b) for i, (f, b) in enumerate(zip(people, bought))], "customer_sk long, features array<float>, bought array<long>")
    found = recommendations.best_unbought(customers, spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(items)], "item_sk long, features array<float>"), 5).collect()
    scores = people @ items.T
    want = {(c, rank): item for c, own in enumerate(bought) for rank, item in enumerate(sorted(set(range(30)) - set(own), key=lambda i: -scores[c, i])[:5], 1)}
    assert {(r.customer_sk, r["rank"]): r.item_sk for r in found} == want


def test_recommendations_find_held_out_purchases(spark, data_dir):
    pairs = recommendations.purchases(Sources(spark, f"{data_dir}/sf0.01"))
    held_out = F.pmod(F.xxhash64("customer_sk", "item_sk"), F.lit(10)) == 0
    known, hidden = defaultdict(set), defaultdict(set)
    for r in pairs.select("customer_sk", "item_sk", held_out.alias("hidden")).collect():
        (hidden if r.hidden else known)[r.customer_sk].add(r.item_sk)
    sold = set().union(*known.values())
    found = defaultdict(list)
    for r in recommendations.recommend(pairs.where(~held_out)).orderBy("customer_sk", "rank").collect():
        found[r.customer_sk].append(r)
    assert set(found) == {c for c in known if sold - known[c]}
    hits = by_chance = 0
    for customer, own in found.items():
        picked = [r.item_sk for r in own]
        assert [r["rank"] for r in own] == list(range(1, min(10, len(sold - known[customer])) + 1))
        assert len(set(picked)) == len(picked) and not known[customer] & set(picked)
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
        wanted = hidden[customer] & sold
        hits += len(wanted & set(picked))
        by_chance += len(picked) * len(wanted) / len(sold - known[customer])
    assert hits > 1.3 * by_chance, (hits, by_chance)
    assert len({tuple(r.item_sk for r in own) for own in found.values()}) > len(found) / 2
