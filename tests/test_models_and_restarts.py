"""Learned segments and forecasts, key checks, samples and restarts on small rows made up for the tests."""

import datetime as dt
import os
import time

import pytest

from martlet.jobs import builds
from martlet.operators.cap import cap_rows
from martlet.plans import items, models
from martlet.plans.approx import stratified_sample
from martlet.plans.history import stamp_run
from martlet.plans.quality import orphan_keys
from martlet.sources.store import try_read


@pytest.mark.parametrize("features, segments", [([1.0] * 7, 5), ([1.0, 1.0, 2.0, 2.0, 2.0, 3.0], 5), ([1.0, 1.0], 2)])
def test_segments_of_equal_customers_are_not_empty(spark, monkeypatch, features, segments):
    rows = [(i, x, 0.5, 0.5) for i, x in enumerate(features)]
    monkeypatch.setattr(models, "segment_features", lambda src: spark.createDataFrame(rows, "customer_sk long, x1 double, x2 double, x3 double"))
    found = models.customer_segments_kmeans(None).collect()
    assert sorted(r.customer_sk for r in found) == list(range(len(features)))
    assert {r.segment for r in found} == set(range(segments))
    assert all(r.distance == 0 for r in found)


def test_every_item_sold_has_a_forecast(spark, data_dir):
    src = models.Sources(spark, f"{data_dir}/sf0.001")
    known = src["date_dim"].select("d_date_sk")
    lines = models.sales_lines(src, ["item_sk", "sold_date_sk"]).join(known, models.F.col("sold_date_sk") == models.F.col("d_date_sk"))
    found = models.weekly_demand_forecast(src)
    assert found.select("item_sk").distinct().count() == lines.select("item_sk").distinct().count()
    assert found.where("forecast_units < 0 or forecast_units is null or week_start is null").isEmpty()


def test_pairs_equal_plain_counts(spark):
    baskets = {1: [1, 2, 3], 2: [1, 2, 2], 3: [2, 3], 4: [1, 2, None], 5: [4]}
    lines = spark.createDataFrame([(t, i) for t, own in baskets.items() for i in own], "ss_ticket_number long, ss_item_sk long")
    found = items.item_pair_affinity({"store_sales": lines}, min_tickets=2).collect()
    assert {(r.item_a, r.item_b, r.tickets): (r.support, r.confidence_ab, r.confidence_ba) for r in found} == {
        (1, 2, 3): (0.6, 1.0, 0.75), (2, 3, 2): (0.4, 0.5, 1.0)}


def test_sample_does_not_depend_on_partitions(spark):
    ledger = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 'web_sale', 'store_sale') as transaction_type")
    first, second = (sorted(r.id for r in stratified_sample(x).collect()) for x in (ledger.repartition(3), ledger.repartition(7, "id")))
    assert first == second and 100 < len(first) < 300


def test_cap_reads_only_the_files_it_needs(spark, tmp_path):
    spark.range(1000).repartition(10).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    capped = cap_rows(rows, 150)
    found = [r.id for r in capped.collect()]
    assert len(set(found)) == 150 and found == [r.id for r in cap_rows(rows, 150).collect()]
    assert capped.selectExpr("id").join(rows.selectExpr("id", "_metadata.file_path as path"), "id").select("path").distinct().count() == 2
    assert cap_rows(rows, 5000).count() == 1000


def test_times_without_a_zone_are_utc(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        stamped = stamp_run(spark.range(1), ["id"], dt.datetime(2024, 1, 1, 6)).selectExpr("string(model_built_at)").first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert stamped == "2024-01-01 06:00:00"


def test_empty_tables_still_have_a_row_per_checked_column(spark):
    none = spark.createDataFrame([], "item_sk long")
    found = orphan_keys([("sales", none, [("item_sk", "item")])], {"item": none})
    assert [tuple(r) for r in found.collect()] == [("sales", "item_sk", 0, 0, 0)]


def test_an_unreadable_table_is_an_error(spark, tmp_path):
    assert try_read(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "broken").mkdir()
    with pytest.raises(Exception):
        try_read(spark, str(tmp_path / "broken"))


def test_run_stamps_go_on_after_a_stop(spark, data_dir, tmp_path):
    base, times = f"{data_dir}/sf0.001", builds.RUN_STAMP_TIMES
    builds.run_stamp_snapshot(spark, base, times[:2], location=str(tmp_path / "stopped"))
    resumed = builds.run_stamp_snapshot(spark, base, times, location=str(tmp_path / "stopped"))
    whole = builds.run_stamp_snapshot(spark, base, times, location=str(tmp_path / "whole"))
    assert resumed.exceptAll(whole).isEmpty() and whole.exceptAll(resumed).isEmpty() and not whole.isEmpty()
