"""Stored tables that change in parts, histories with one version per run, and the column gate, on small made-up rows."""

import datetime as dt
import os
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.jobs import builds, ledger
from martlet.operators.scd import SnapshotError, empty_history, snapshot
from martlet.plans import inventory, marts
from martlet.plans.quality import ConformanceError, checked_sources
from martlet.sources.parts import PartedTable, merge_latest
from martlet.sources.schemas import declared_schema
from martlet.sources.tables import Sources


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table, rng = PartedTable(spark, str(tmp_path / "t")), random.Random(1)
    schema = "k long, v string, at int"
    batches = [[(rng.randrange(200), f"{i}-{j}", 10 * i + rng.randrange(9)) for j in range(100)] for i in range(3)] + [[(7, "late", -1), (7, "new", 99)]]
    want = {}
    for batch in batches:
        before = table.parts()
        merge_latest(table, spark.createDataFrame(batch, schema), ["k"], "at")
        for row in batch:
            want.setdefault(row[0], []).append(row)
    found = table.read(schema).collect()
    assert len(found) == len(want) and all(tuple(r) in want[r.k] and r.at == max(x[2] for x in want[r.k]) for r in found)
    after = table.parts()
    assert sum(before[b] != after[b] for b in before) == 1 and len(after) == 8


def sold(spark, loads):
    """Sources with only store sales: (item, ticket, price, year of the load)."""
    lines = [{"ss_item_sk": i, "ss_ticket_number": t, "ss_sales_price": Decimal(p), "loaded_at": dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc)} for i, t, p, year in loads]
    return {t: spark.createDataFrame(lines if t == "store_sales" else [], declared_schema(t, with_loaded_at=t in marts.FACTS)) for t in (*marts.FACTS, *ledger.LOOKUPS)}


def stock(spark, counts):
    rows = [(i, w, q, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)) for day, i, w, q in counts]
    return spark.createDataFrame(rows, "item_sk long, warehouse_sk long, quantity_on_hand int, run_at timestamp")


def test_stock_history_has_a_version_per_run_and_survives_a_bad_one(spark, tmp_path):
    rng = random.Random(4)
    counts = [(day, i, w, rng.choice([None, 1, 2])) for day in range(1, 8) for i in range(5) for w in range(3) if rng.random() < 0.8]
    table = PartedTable(spark, str(tmp_path / "h"))
    inventory.record_stock_runs(table, stock(spark, [c for c in counts if c[0] < 4]))
    with pytest.raises(SnapshotError, match="two quantities"):
        inventory.record_stock_runs(table, stock(spark, counts + [(6, 9, 9, 1), (6, 9, 9, 2)]))
    assert table.latest()[0] == 5
    inventory.record_stock_runs(table, stock(spark, counts))
    inventory.record_stock_runs(table, stock(spark, counts))
    assert table.latest()[0] == 7

    for last in (3, 7):
        want, open_now = [], {}
        for day in range(1, last + 1):
            for d, i, w, q in counts:
                if d == day and ((i, w) not in open_now or open_now[i, w][0] != q):
                    if (i, w) in open_now:
                        want.append((i, w, *open_now[i, w], day))
                    open_now[i, w] = q, day
        want += [(*k, *v, None) for k, v in open_now.items()]
        found = inventory.stock_history(table, last).select("item_sk", "warehouse_sk", "quantity_on_hand", F.day("valid_from"), F.day("valid_to"))
        assert rows_of(found) == sorted(want, key=repr)
    with pytest.raises(SnapshotError, match="earlier"):
        inventory.record_stock_runs(PartedTable(spark, str(tmp_path / "h")), stock(spark, counts).withColumn("run_at", F.col("run_at") - F.expr("interval 1 hour")))


def test_snapshot_times_are_utc_wherever_the_job_runs(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        source = spark.createDataFrame([(1, "a")], "k int, v string")
        at = dt.datetime(2024, 1, 1, 6)
        history = snapshot(empty_history(source.schema, spark), source, ["k"], ["v"], at)
        again = snapshot(history, source, ["k"], ["v"], at)
        assert [r[0] for r in again.selectExpr("string(valid_from)").collect()] == ["2024-01-01 06:00:00"]
        with pytest.raises(SnapshotError):
            snapshot(history, source, ["k"], ["v"], dt.datetime(2024, 1, 1, 5, 59))
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_builds_stop_at_missing_and_mistyped_columns(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    for table in (*marts.FACTS, *ledger.LOOKUPS):
        df = spark.read.parquet(f"{base}/{table}.parquet")
        if table == "stores":
            df = df.withColumn("store_sk", F.col("store_sk").cast("string"))
        df.drop("ws_item_sk", "ws_quantity").write.parquet(str(tmp_path / f"{table}.parquet"))
    for build in (ledger.transactions, ledger.ledger_reconciliation, builds.incremental_ledger_merge, builds.ledger_date_backfill):
        with pytest.raises(ConformanceError, match=r"3 source columns.*web_sales.ws_item_sk \(missing\), web_sales.ws_quantity \(missing\), stores.store_sk \(type"):
            build(spark, str(tmp_path))
    with pytest.raises(ConformanceError):
        ledger.stage_web_sales(spark, str(tmp_path))
    assert checked_sources(spark, base, ["web_sales"])["web_sales"].count() > 0
