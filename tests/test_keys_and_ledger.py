"""Hashed keys, the reference and corrected ledger rules on a hand-made example, and union checks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.keys import surrogate_key
from martlet.operators.union import union_relations
from martlet.plans import marts
from martlet.sources.schemas import declared_schema


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([(1, 100), (2, 200), (3, 300), (1, None), (None, 1)], "a bigint, b bigint")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert got == [
        "5872b2772f33f75f5e57552b5d1590f5",
        "506f538920eb44bee0a8d02209b624b1",
        "e3b814f510db48f6390468b3dd1c9d9c",
        "9902a3dc3ffe71035ef18229afae9987",
        "b82c6014484453a40554f217f8c20eb2",
    ]


def _row(table, **values):
    schema = declared_schema(table, with_loaded_at=True)
    return tuple(values.get(f.name) for f in schema.fields)


class FakeSources(dict):
    """Small in-memory raw tables keyed by name."""


@pytest.fixture()
def example(spark):
    # Made-up rows for the test: one line per channel, kinds and customer roles chosen to expose slips.
    d = Decimal
    t = dt.datetime(2024, 1, 1)
    tables = {
        "store_sales": [_row("store_sales", ss_item_sk=1, ss_ticket_number=100, ss_customer_sk=10, ss_store_sk=1,
                             ss_sales_price=d("10.00"), ss_sold_date_sk=2451545, loaded_at=t)],
        "catalog_sales": [_row("catalog_sales", cs_item_sk=2, cs_order_number=200, cs_bill_customer_sk=10,
                               cs_ship_customer_sk=11, cs_call_center_sk=2, cs_sales_price=d("20.00"),
                               cs_sold_date_sk=2451545, loaded_at=t)],
        "web_sales": [
            _row("web_sales", ws_item_sk=3, ws_order_number=300, ws_bill_customer_sk=99, ws_sales_price=d("30.00"),
                 ws_sold_date_sk=2451545, loaded_at=t),
            _row("web_sales", ws_item_sk=1, ws_order_number=100, loaded_at=t),
        ],
        "store_returns": [_row("store_returns", sr_item_sk=1, sr_ticket_number=100, sr_customer_sk=10,
                               sr_store_sk=1, sr_return_amt=d("10.00"), sr_returned_date_sk=2451550, loaded_at=t)],
        "catalog_returns": [_row("catalog_returns", cr_item_sk=2, cr_order_number=200,
                                 cr_returning_customer_sk=11, cr_refunded_customer_sk=10, cr_call_center_sk=2,
                                 cr_return_amount=d("40.00"), cr_returned_date_sk=2451550, loaded_at=t)],
        "web_returns": [_row("web_returns", wr_item_sk=3, wr_order_number=300, wr_returning_customer_sk=11,
                             wr_return_amt=d("30.00"), wr_returned_date_sk=2451550, loaded_at=t)],
    }
    src = FakeSources({k: spark.createDataFrame(v, declared_schema(k, with_loaded_at=True)) for k, v in tables.items()})
    src["customers"] = spark.createDataFrame([(10, "Ada", "L", True, "F"), (11, "Ben", "K", False, "M")],
                                             declared_schema("customers"))
    src["stores"] = spark.createDataFrame([(1, "North", "A", "X"), (2, "South", "B", "Y")], declared_schema("stores"))
    dd = declared_schema("date_dim")
    rows = []
    for sk, day in ((2451545, dt.date(2000, 1, 1)), (2451550, dt.date(2000, 1, 6))):
        rows.append(tuple({"d_date_sk": sk, "d_date": day}.get(f.name) for f in dd.fields))
    src["date_dim"] = spark.createDataFrame(rows, dd)
    return src


def test_reference_ledger(example):
    led = marts.transactions(example, capped=False)
    rows = led.collect()
    assert len(rows) == 7
    got = {(r["transaction_type"], r["item_sk"]): r for r in rows}
    sr = got[("store_return", 1)]
    assert sr["store_sk"] is None and sr["store_name"] is None and sr["transaction_amount"] == Decimal("-10.00")
    cr = got[("catalog_return", 2)]
    assert cr["store_sk"] == 2 and cr["store_name"] == "South" and cr["transaction_amount"] is None
    assert cr["customer_sk"] == 11 and cr["first_name"] == "Ben" and cr["call_center_sk"] is None
    cs = got[("catalog_sale", 2)]
    assert cs["customer_sk"] == 10 and cs["call_center_sk"] == 2 and cs["store_sk"] is None
    assert cs["transaction_date"] == dt.date(2000, 1, 1)
    ws_null = [r for r in rows if r["transaction_type"] == "web_sale" and r["item_sk"] == 1][0]
    assert ws_null["transaction_date"] is None and ws_null["transaction_amount"] is None
    assert got[("web_return", 3)]["transaction_amount"] == Decimal("-30.00")
    ids = [r["transaction_id"] for r in rows]
    assert len(set(ids)) == 3  # a sale and its return share an id; the two (1, 100) lines collide across channels


def test_corrected_ledger(example):
    rows = marts.transactions(example, capped=False, corrected=True).collect()
    got = {(r["transaction_type"], r["item_sk"]): r for r in rows}
    assert got[("store_return", 1)]["store_name"] == "North"
    cr = got[("catalog_return", 2)]
    assert cr["call_center_sk"] == 2 and cr["store_sk"] is None and cr["transaction_amount"] == Decimal("-40.00")
    assert len({r["transaction_id"] for r in rows}) == 7


def test_repeated_date_key_fans_out(example, spark):
    doubled = example["date_dim"].unionAll(example["date_dim"].where(F.col("d_date_sk") == 2451545))
    src = type(example)(example)
    src["date_dim"] = doubled
    assert marts.transactions(src, capped=False).count() == 10


def test_union_rejects_conflicting_types(spark):
    a = spark.createDataFrame([(1,)], "x bigint")
    b = spark.createDataFrame([("q",)], "x string")
    with pytest.raises(TypeError, match="'x'"):
        union_relations([("a", a), ("b", b)])


def test_union_superset_order(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3, 4)], "z int, x int")
    out = union_relations([("a", a), ("b", b)])
    assert out.columns == ["source_relation", "x", "y", "z"]
    assert sorted(map(tuple, out.collect())) == [("a", 1, 2, None), ("b", 4, None, 3)]
