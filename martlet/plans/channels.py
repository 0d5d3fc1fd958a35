"""Sales and returns of the three channels in one common shape.

Reports that look across channels work on these stacked relations instead of
repeating per-channel logic. Column pruning reaches each scan through the
union, so a report reads only the raw columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.tables import Sources

CHANNELS = ("store", "catalog", "web")

# Raw column per channel for each common sales field (None: the channel has none). An outlet is a
# store, a catalog page or a web site.
SALES_FIELDS: dict[str, dict[str, str | None]] = {
    "store": {
        "item_sk": "ss_item_sk", "number": "ss_ticket_number", "buyer_sk": "ss_customer_sk",
        "ship_customer_sk": None, "sold_date_sk": "ss_sold_date_sk", "ship_date_sk": None,
        "quantity": "ss_quantity", "sales_price": "ss_sales_price", "ext_sales_price": "ss_ext_sales_price",
        "promo_sk": "ss_promo_sk", "store_sk": "ss_store_sk", "warehouse_sk": None, "ship_mode_sk": None,
        "net_profit": "ss_net_profit", "outlet_sk": "ss_store_sk", "loaded_at": "loaded_at",
    },
    "catalog": {
        "item_sk": "cs_item_sk", "number": "cs_order_number", "buyer_sk": "cs_bill_customer_sk",
        "ship_customer_sk": "cs_ship_customer_sk", "sold_date_sk": "cs_sold_date_sk",
        "ship_date_sk": "cs_ship_date_sk", "quantity": "cs_quantity", "sales_price": "cs_sales_price",
        "ext_sales_price": "cs_ext_sales_price", "promo_sk": "cs_promo_sk", "store_sk": None,
        "warehouse_sk": "cs_warehouse_sk", "ship_mode_sk": "cs_ship_mode_sk", "net_profit": "cs_net_profit",
        "outlet_sk": "cs_catalog_page_sk", "loaded_at": "loaded_at",
    },
    "web": {
        "item_sk": "ws_item_sk", "number": "ws_order_number", "buyer_sk": "ws_bill_customer_sk",
        "ship_customer_sk": "ws_ship_customer_sk", "sold_date_sk": "ws_sold_date_sk",
        "ship_date_sk": "ws_ship_date_sk", "quantity": "ws_quantity", "sales_price": "ws_sales_price",
        "ext_sales_price": "ws_ext_sales_price", "promo_sk": "ws_promo_sk", "store_sk": None,
        "warehouse_sk": "ws_warehouse_sk", "ship_mode_sk": "ws_ship_mode_sk", "net_profit": "ws_net_profit",
        "outlet_sk": "ws_web_site_sk", "loaded_at": "loaded_at",
    },
}

SALES_TYPES = {
    "item_sk": "bigint", "number": "bigint", "buyer_sk": "bigint", "ship_customer_sk": "bigint",
    "sold_date_sk": "bigint", "ship_date_sk": "bigint", "quantity": "int", "sales_price": "decimal(7,2)",
    "ext_sales_price": "decimal(7,2)", "promo_sk": "bigint", "store_sk": "bigint", "warehouse_sk": "bigint",
    "ship_mode_sk": "bigint", "net_profit": "decimal(7,2)", "outlet_sk": "bigint", "loaded_at": "timestamp",
}

# Raw column per channel for each common returns field. The buyer of a return
# is the store customer or the returning (shipped-to) customer; the refunded
# customer is the store customer or the billed one who gets the money back.
RETURNS_FIELDS: dict[str, dict[str, str | None]] = {
    "store": {
        "item_sk": "sr_item_sk", "number": "sr_ticket_number", "customer_sk": "sr_customer_sk",
        "refunded_customer_sk": "sr_customer_sk", "return_date_sk": "sr_returned_date_sk",
        "return_quantity": "sr_return_quantity", "amount": "sr_return_amt", "net_loss": "sr_net_loss",
        "reason_sk": "sr_reason_sk", "store_sk": "sr_store_sk", "outlet_sk": "sr_store_sk", "loaded_at": "loaded_at",
    },
    "catalog": {
        "item_sk": "cr_item_sk", "number": "cr_order_number", "customer_sk": "cr_returning_customer_sk",
        "refunded_customer_sk": "cr_refunded_customer_sk", "return_date_sk": "cr_returned_date_sk",
        "return_quantity": "cr_return_quantity", "amount": "cr_return_amount", "net_loss": "cr_net_loss",
        "reason_sk": "cr_reason_sk", "store_sk": None, "outlet_sk": "cr_catalog_page_sk", "loaded_at": "loaded_at",
    },
    "web": {
        "item_sk": "wr_item_sk", "number": "wr_order_number", "customer_sk": "wr_returning_customer_sk",
        "refunded_customer_sk": "wr_refunded_customer_sk", "return_date_sk": "wr_returned_date_sk",
        "return_quantity": "wr_return_quantity", "amount": "wr_return_amt", "net_loss": "wr_net_loss",
        "reason_sk": "wr_reason_sk", "store_sk": None, "outlet_sk": None, "loaded_at": "loaded_at",
    },
}

RETURNS_TYPES = {
    "item_sk": "bigint", "number": "bigint", "customer_sk": "bigint", "refunded_customer_sk": "bigint",
    "return_date_sk": "bigint", "return_quantity": "int", "amount": "decimal(7,2)",
    "net_loss": "decimal(7,2)", "reason_sk": "bigint", "store_sk": "bigint", "outlet_sk": "bigint",
    "loaded_at": "timestamp",
}

SALES_TABLE = {"store": "store_sales", "catalog": "catalog_sales", "web": "web_sales"}
RETURNS_TABLE = {"store": "store_returns", "catalog": "catalog_returns", "web": "web_returns"}


def _stack(src: Sources, tables, fields, types, columns, channels) -> DataFrame:
    out = None
    for ch in channels:
        mapping = fields[ch]
        cols = [F.lit(ch).alias("channel")]
        for c in columns:
            raw = mapping[c]
            cols.append((F.col(raw) if raw else F.lit(None)).cast(types[c]).alias(c))
        part = src[tables[ch]].select(*cols)
        out = part if out is None else out.unionAll(part)
    return out


def sales_lines(src: Sources, columns: list[str], channels=CHANNELS) -> DataFrame:
    """Raw sales rows of ``channels`` as (channel, *columns); repeats kept."""
    return _stack(src, SALES_TABLE, SALES_FIELDS, SALES_TYPES, columns, channels)


def returns_lines(src: Sources, columns: list[str], channels=CHANNELS) -> DataFrame:
    """Raw returns rows of ``channels`` as (channel, *columns); repeats kept."""
    return _stack(src, RETURNS_TABLE, RETURNS_FIELDS, RETURNS_TYPES, columns, channels)


def known_dates(src: Sources) -> DataFrame:
    """``(date_sk, date)`` of the calendar dimension, for date lookups.

    The calendar has one row per day, so its size is fixed by the span it
    covers, never by the facts; lookups against it are broadcast.
    """
    return F.broadcast(src["date_dim"].select(F.col("d_date_sk").alias("date_sk"), F.col("d_date").alias("date")))
