"""Removal of personal data, column profiles, and streams whose groups change later; small rows are made up for the tests."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from martlet.jobs import builds, quality
from martlet.plans import privacy
from martlet.plans.profile import table_profile
from martlet.sources.parts import PartedTable
from martlet.sources.tables import Sources
from martlet.streaming import feeds
from tests.helpers import bag

LEDGER = "customer_sk long, transaction_amount int, transaction_date date, first_name string, last_name string, is_preferred_customer boolean, gender string"
PEOPLE = "customer_sk long, first_name string, last_name string, is_preferred_customer boolean, gender string"
AS_OF = dt.date(2024, 1, 31)


def ago(days):
    return AS_OF - dt.timedelta(days=days)


def test_only_customers_inactive_for_over_730_days_are_purged(spark, tmp_path):
    person = ("Ann", "Made-Up", True, "F")
    dates = {1: [ago(0)], 2: [ago(730), ago(900)], 3: [ago(731), None], 4: [None], 5: [ago(1000), ago(1000)], None: [ago(999)]}
    rows = [(c, i, d, *person) for c, own in dates.items() for i, d in enumerate(own)]
    ledger, people = PartedTable(spark, str(tmp_path / "ledger")), PartedTable(spark, str(tmp_path / "people"))
    ledger.commit([("", ledger.write(spark.createDataFrame(rows, LEDGER), privacy.month_part()))])
    people.commit([("", people.write(spark.createDataFrame([(c, *person) for c in (1, 2, 3, 3, 4, 5, 6)], PEOPLE), F.lit("all")))])
    recent = ledger.parts()["2024-01"]
    gone = {3, 5}
    for as_of in (None, AS_OF):  # the second run finds nothing more to do
        privacy.purge_inactive(ledger, LEDGER, people, PEOPLE, as_of)
        want = [(c, i, d, *((None,) * 4 if c in gone else person)) for c, i, d, *_ in rows]
        assert bag(ledger.read(LEDGER).collect()) == bag(want)
        assert bag(people.read(PEOPLE).collect()) == bag([(c, *((None,) * 4 if c in gone else person)) for c in (1, 2, 3, 3, 4, 5, 6)])
    assert ledger.parts()["2024-01"] == recent
    assert not set(ledger.replaced()) & set(ledger.parts().values()) and ledger.replaced()


def test_purged_ledger_keeps_rows_and_amounts(spark, data_dir, tmp_path):
    as_of, root = dt.date(2023, 12, 31), str(tmp_path / "t")
    found = builds.inactive_customer_purge(spark, f"{data_dir}/odd", as_of, root)
    stored = PartedTable(spark, f"{root}/ledger").read(found.schema, version=1)
    kept = [c for c in found.columns if c not in privacy.PERSONAL]
    assert bag(stored.select(kept).collect()) == bag(found.select(kept).collect())
    last = defaultdict(lambda: None)
    rows = found.collect()
    for r in rows:
        if r.transaction_date and r.customer_sk is not None:
            last[r.customer_sk] = max(last[r.customer_sk] or r.transaction_date, r.transaction_date)
    inactive = {c for c, d in last.items() if d < as_of - dt.timedelta(days=730)}
    assert all(r.first_name is r.last_name is r.gender is None for r in rows if r.customer_sk in inactive)
    assert any(r.last_name for r in rows)


def test_profile_of_odd_columns(spark):
    rows = [(1, "", 1.5, True, dt.date(2024, 1, 2)), (1, "b ", None, False, None), (None, "B", None, None, None), (10, None, None, True, None)]
    df = spark.createDataFrame(rows, "n int, s string, x double, b boolean, d date").withColumn("m", F.col("n").cast("decimal(7,2)"))
    got = {r.column_name: tuple(r)[2:] for r in table_profile("t", df).collect()}
    assert got == {
        "n": (4, 1, 2, "1", "10"), "s": (4, 1, 3, "", "b "), "x": (4, 3, 1, "1.5", "1.5"), "b": (4, 1, 2, "false", "true"),
        "d": (4, 3, 1, "2024-01-02", "2024-01-02"), "m": (4, 1, 2, "1.00", "10.00"),
    }
    assert all(tuple(r)[2:] == (0, 0, 0, None, None) for r in table_profile("t", df.limit(0)).collect())


def test_profile_of_raw_tables(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = defaultdict(dict)
    for r in quality.source_profile(spark, base).collect():
        got[r.table_name][r.column_name] = r
    assert set(got) == set(quality.PROFILED_TABLES)
    for table in ("store_sales", "item"):
        rows = Sources(spark, base)[table]
        assert list(got[table]) == rows.columns
        exact = rows.agg(*[F.countDistinct(c).alias(c) for c in rows.columns]).first()
        for c in rows.columns:
            assert abs(got[table][c].distinct_values - exact[c]) <= 0.05 * exact[c], c


def test_the_delivery_loaded_first_stays_whatever_order_files_arrive_in(spark, data_dir, tmp_path):
    sales = Sources(spark, f"{data_dir}/odd")["store_sales"]
    base = str(tmp_path / "raw")
    target = f"{base}/store_sales.parquet"
    halves = [sales.where("loaded_at >= '2022-06-01'"), sales.where("loaded_at < '2022-06-01'")]
    first = sales.groupBy("ss_item_sk", "ss_ticket_number").agg(F.min("loaded_at")).collect()
    for half in halves:  # the later loads arrive first, and the stream is started again for the earlier ones
        half.write.mode("append").parquet(target)
        found = feeds.stream_sales_dedupe(spark, base, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert found.columns == sales.columns
    assert bag(found.select("ss_item_sk", "ss_ticket_number", "loaded_at").collect()) == bag(first)
    assert found.exceptAll(sales).count() == 0
