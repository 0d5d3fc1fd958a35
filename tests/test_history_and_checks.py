"""Type-2 history, run stamps, key checks, freshness, caps and distributed positions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martlet.operators.cap import cap_rows
from martlet.operators.ranking import add_positions, ntile_score
from martlet.operators.scd import SnapshotError, apply_runs, empty_history, snapshot
from martlet.plans import quality
from martlet.plans.history import stamp_run

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _hist(spark, rows_t1, rows_t2):
    s1 = spark.createDataFrame(rows_t1, "k int, v string, note string")
    s2 = spark.createDataFrame(rows_t2, "k int, v string, note string")
    h = snapshot(empty_history(s1.schema, spark), s1, ["k"], ["v"], T1)
    return snapshot(h, s2, ["k"], ["v"], T2), s2


def test_snapshot_cases(spark):
    h, s2 = _hist(
        spark,
        [(1, "a", None), (2, "a", "x"), (3, None, None), (4, None, None), (5, "a", None)],
        [(1, "b", None), (2, "a", "y"), (3, "a", None), (4, None, None), (6, "a", None)],
    )
    rows = _sorted((r.k, r.v, r.note, r.valid_from, r.valid_to) for r in h.collect())
    assert rows == _sorted([
        (1, "a", None, T1, T2), (1, "b", None, T2, None),
        (2, "a", "x", T1, None),
        (3, None, None, T1, T2), (3, "a", None, T2, None),
        (4, None, None, T1, None),
        (5, "a", None, T1, None),
        (6, "a", None, T2, None),
    ])
    again = snapshot(h, s2, ["k"], ["v"], T2)
    assert _sorted(map(tuple, again.collect())) == _sorted(map(tuple, h.collect()))
    with pytest.raises(SnapshotError):
        snapshot(h, s2, ["k"], ["v"], T1)


def test_apply_runs_equals_one_at_a_time(spark):
    rng = random.Random(3)
    runs = []
    for day in range(6):
        for k in range(8):
            if rng.random() < 0.8:
                runs.append((k, rng.choice(["a", "b", None]), dt.datetime(2024, 1, 1 + day)))
    df = spark.createDataFrame(runs, "k int, v string, run_at timestamp")
    h_all = apply_runs(empty_history(df.drop("run_at").schema, spark), df, ["k"], ["v"])
    h = empty_history(df.drop("run_at").schema, spark)
    for day in range(6):
        at = dt.datetime(2024, 1, 1 + day)
        h = snapshot(h, df.where(F.col("run_at") == at).drop("run_at"), ["k"], ["v"], at)
    assert _sorted(map(tuple, h_all.collect())) == _sorted(map(tuple, h.collect()))
    opened = h_all.where("valid_to is null").groupBy("k").count().where("count > 1").count()
    assert opened == 0


def test_conflicting_values_fail_the_run(spark):
    src = spark.createDataFrame([(1, "a", None), (1, "b", None)], "k int, v string, note string")
    with pytest.raises(SnapshotError):
        snapshot(empty_history(src.schema, spark), src, ["k"], ["v"], T1)


def test_run_stamps_give_new_keys_each_build(spark):
    stores = spark.createDataFrame([(1, "N"), (2, "S")], "store_sk bigint, store_name string")
    a = stamp_run(stores, ["store_sk"], T1)
    b = stamp_run(stores, ["store_sk"], T2)
    h = snapshot(empty_history(a.schema, spark), a, ["unique_key"], ["unique_key"], T1)
    h = snapshot(h, b, ["unique_key"], ["unique_key"], T2)
    assert h.count() == 4 and h.where("valid_to is null").count() == 4
    assert a.select("model_built_at").distinct().count() == 1


def test_key_checks_small_case(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    rels = [("t", "k", df), ("e", "k", empty)]
    uniq = [tuple(r) for r in quality.unique_failures(rels).collect()]
    assert uniq == [("t", "1", 3)]
    audit = {(r.model, r.test): (r.failures, r.status) for r in quality.key_audit_of(rels).collect()}
    assert audit == {("t", "unique"): (1, "fail"), ("t", "not_null"): (2, "fail"),
                     ("e", "unique"): (0, "pass"), ("e", "not_null"): (0, "pass")}


def test_freshness_boundaries(spark):
    at = dt.datetime(2024, 3, 1)
    ages = {"a": dt.timedelta(days=15), "b": dt.timedelta(days=15, seconds=1), "c": dt.timedelta(days=60),
            "d": dt.timedelta(days=60, seconds=1)}
    tables = [(n, spark.createDataFrame([(at - age,)], "loaded_at timestamp")) for n, age in ages.items()]
    tables.append(("empty", spark.createDataFrame([], "loaded_at timestamp")))
    got = {r.source: r.status for r in quality.source_freshness(tables, at).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "empty": "error"}


def test_cap_is_repeatable_and_exact(spark):
    df = spark.range(5000).select((F.col("id") % 700).alias("a"), F.col("id").alias("b"))
    df = df.unionAll(df.limit(300))  # repeated rows
    one = cap_rows(df, 1000)
    assert one.count() == 1000
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, cap_rows(df, 1000).collect()))
    # a sub-bag of the input
    from collections import Counter
    full = Counter(map(tuple, df.collect()))
    for row, n in Counter(map(tuple, one.collect())).items():
        assert n <= full[row]
    assert cap_rows(df, 10**6).count() == df.count()


def test_positions_match_brute_force(spark):
    rng = random.Random(5)
    data = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, m int")
    got = {r.id: r.position for r in add_positions(df, [F.col("m").desc(), F.col("id").asc()]).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(data, key=lambda r: (-r[1], r[0])))}
    assert got == want
    scored = add_positions(df, [F.col("m").asc(), F.col("id").asc()]).withColumn("s", ntile_score(F.col("position"), 500))
    assert {r.s for r in scored.collect()} == {1, 2, 3, 4, 5}
