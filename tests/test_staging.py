"""Every staged table against its raw table: names, order, values, keys; views and key checks."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from martlet.jobs import ledger
from martlet.plans import quality
from martlet.plans.history import numbered_rows, stamp_run
from martlet.plans.staging import stage
from tests.helpers import bag

# Prefix, key column with its parts, tag, and the columns that do not just lose their prefix.
FACTS = {
    "store_sales": ("ss_", "sale_id", ("ss_item_sk", "ss_ticket_number"), "store_sale", {}),
    "catalog_sales": ("cs_", "sale_id", ("cs_item_sk", "cs_order_number"), "catalog_sale", {}),
    "web_sales": ("ws_", "sale_id", ("ws_item_sk", "ws_order_number"), "web_sale", {}),
    "store_returns": ("sr_", "return_id", ("sr_item_sk", "sr_ticket_number"), "store_return", {"returned_date_sk": "return_date_sk"}),
    "catalog_returns": ("cr_", "return_id", ("cr_item_sk", "cr_order_number"), "catalog_return",
                        {"returned_date_sk": "return_date_sk", "returned_time_sk": "return_time_sk"}),
    "web_returns": ("wr_", "return_id", ("wr_item_sk", "wr_order_number"), "web_return",
                    {"returned_date_sk": "return_date_sk", "returned_time_sk": "return_time_sk"}),
    "inventory": ("inv_", "inventory_sk", ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"), None, {}),
}
DIMENSIONS = {
    "date_dim": ("d_", {}), "item": ("i_", {}), "promotion": ("p_", {"promo_sk": "promotion_sk", "promo_id": "promotion_id"}),
    "warehouse": ("w_", {}), "catalog_page": ("cp_", {}), "web_site": ("", {}),
}


@pytest.mark.parametrize("table", FACTS)
def test_staged_facts(spark, data_dir, table):
    prefix, key, parts, tag, names = FACTS[table]
    base = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{base}/{table}.parquet").drop("loaded_at")
    staged = getattr(ledger, f"stage_{table}")(spark, base)
    short = [c.removeprefix(prefix) for c in raw.columns]
    head = [key] + (["transaction_type"] if tag else [])
    assert staged.columns == head + [names.get(c, c) for c in short]
    rows = staged.collect()
    assert bag(r[len(head):] for r in rows) == bag(raw.collect())  # the caps are larger than these tables
    places = [staged.columns.index(names.get(c := p.removeprefix(prefix), c)) for p in parts]
    assert all(r[0] == hashlib.md5("-".join(str(r[i]) for i in places).encode()).hexdigest() for r in rows)
    assert not tag or {r.transaction_type for r in rows} == {tag}
    assert spark.table(f"stage_{table}").columns == staged.columns


@pytest.mark.parametrize("table", DIMENSIONS)
def test_staged_dimensions(spark, data_dir, table):
    prefix, names = DIMENSIONS[table]
    base = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{base}/{table}.parquet")
    staged = getattr(ledger, f"stage_{table}")(spark, base)
    short = [c.removeprefix(prefix) for c in raw.columns]
    assert staged.columns == [names.get(c, c) for c in short]
    assert bag(staged.collect()) == bag(raw.collect())


def test_staged_web_pages(spark):
    page = spark.createDataFrame([(1, "P1", "http://a.b")], "wp_web_page_sk long, wp_web_page_id string, wp_url string")
    assert stage(page, "web_page").first().asDict() == {"web_page_sk": 1, "web_page_id": "P1", "url": "http://a.b"}


def test_the_second_ledger_equals_the_first(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first, second = ledger.transactions(spark, base), ledger.transactions_duplicate(spark, base)
    assert first.columns == second.columns and bag(first.collect()) == bag(second.collect())
    checks = {r.test: r for r in spark.table("transactions_key_checks").collect()}
    repeats = first.groupBy("transaction_id").count().where("count > 1").count()
    assert (checks["unique"].failures, checks["not_null"].failures) == (repeats, 0)
    assert spark.table("transactions_duplicate").count() == first.count()


def test_null_keys_are_counted(spark):
    relations = [("a", "k", spark.createDataFrame([(1,), (None,), (None,)], "k long")), ("b", "k", spark.createDataFrame([("x",)], "k string"))]
    found = {r[0]: r[-1] for r in quality.not_null_failures(relations).collect()}
    assert found.get("a") == 2 and not found.get("b")


def test_numbered_rows_can_be_stamped(spark):
    stamped = stamp_run(numbered_rows(spark, 10), ["number"], dt.datetime(2024, 1, 1))
    assert [r.number for r in stamped.orderBy("number").collect()] == list(range(10))
    assert stamped.select(F.countDistinct("unique_key")).first()[0] == 10
