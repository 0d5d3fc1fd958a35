"""Data-quality jobs over the raw tables under ``base``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import builds, marts, profile, quality
from martlet.plans.staging import stage
from martlet.sources.schemas import LOADED_TABLES
from martlet.sources.store import new_location
from martlet.sources.tables import Sources, publish_view

# The raw tables that are delivered.
PROFILED_TABLES = (
    "store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns", "web_returns", "inventory",
    "customers", "warehouse", "date_dim", "item", "promotion", "stores", "reason", "catalog_page", "web_site",
)

# Natural keys of the delivered fact tables.
NATURAL_KEYS = {
    "store_sales": ("ss_item_sk", "ss_ticket_number"),
    "catalog_sales": ("cs_item_sk", "cs_order_number"),
    "web_sales": ("ws_item_sk", "ws_order_number"),
    "store_returns": ("sr_item_sk", "sr_ticket_number"),
    "catalog_returns": ("cr_item_sk", "cr_order_number"),
    "web_returns": ("wr_item_sk", "wr_order_number"),
    "inventory": ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"),
}

# Business date key of each loaded table.
BUSINESS_DATE_KEYS = {
    "store_sales": "ss_sold_date_sk", "catalog_sales": "cs_sold_date_sk", "web_sales": "ws_sold_date_sk",
    "store_returns": "sr_returned_date_sk", "catalog_returns": "cr_returned_date_sk",
    "web_returns": "wr_returned_date_sk", "inventory": "inv_date_sk",
}

# Foreign keys checked against the delivered dimensions: (column, dimension).
FOREIGN_KEYS = {
    "store_sales": [("ss_sold_date_sk", "date_dim"), ("ss_item_sk", "item"), ("ss_customer_sk", "customers"),
                    ("ss_store_sk", "stores"), ("ss_promo_sk", "promotion")],
    "catalog_sales": [("cs_sold_date_sk", "date_dim"), ("cs_ship_date_sk", "date_dim"),
                      ("cs_bill_customer_sk", "customers"), ("cs_ship_customer_sk", "customers"),
                      ("cs_item_sk", "item"), ("cs_promo_sk", "promotion")],
    "web_sales": [("ws_sold_date_sk", "date_dim"), ("ws_ship_date_sk", "date_dim"), ("ws_item_sk", "item"),
                  ("ws_bill_customer_sk", "customers"), ("ws_ship_customer_sk", "customers"),
                  ("ws_promo_sk", "promotion")],
    "store_returns": [("sr_returned_date_sk", "date_dim"), ("sr_item_sk", "item"), ("sr_customer_sk", "customers"),
                      ("sr_store_sk", "stores")],
    "catalog_returns": [("cr_returned_date_sk", "date_dim"), ("cr_item_sk", "item"),
                        ("cr_refunded_customer_sk", "customers"), ("cr_returning_customer_sk", "customers")],
    "web_returns": [("wr_returned_date_sk", "date_dim"), ("wr_item_sk", "item"),
                    ("wr_refunded_customer_sk", "customers"), ("wr_returning_customer_sk", "customers")],
    "inventory": [("inv_date_sk", "date_dim"), ("inv_item_sk", "item")],
}

DIMENSION_KEYS = {"date_dim": "d_date_sk", "item": "i_item_sk", "customers": "customer_sk",
                  "stores": "store_sk", "promotion": "p_promo_sk"}


def tested_relations(src: Sources) -> list[quality.KeyedRelation]:
    """The twelve keyed relations of the build, as their jobs build them (caps included).

    Each capped fact table feeds three tested models; capped relations hold a
    bounded number of rows, so they are cached once instead of recomputed.
    """
    staged = marts.stage_facts(src, capped=True)
    facts = marts.StagedFacts(**{t: getattr(staged, t).cache() for t in marts.FACTS})
    return [
        ("stage_store_sales", "sale_id", facts.store_sales),
        ("stage_catalog_sales", "sale_id", facts.catalog_sales),
        ("stage_web_sales", "sale_id", facts.web_sales),
        ("stage_store_returns", "return_id", facts.store_returns),
        ("stage_catalog_returns", "return_id", facts.catalog_returns),
        ("stage_web_returns", "return_id", facts.web_returns),
        ("stage_inventory", "inventory_sk", stage(src["inventory"], "inventory")),
        ("stage_item", "item_sk", stage(src["item"], "item")),
        ("stage_promotion", "promotion_sk", stage(src["promotion"], "promotion")),
        ("sales_unioned", "sale_id", marts.sales_unioned(facts)),
        ("returns_unioned", "return_id", marts.returns_unioned(facts)),
        ("transactions", "transaction_id",
         marts.enrich(marts.ledger_unenriched(facts), src["customers"], src["stores"], src["date_dim"])),
    ]


def check_unique_key(spark: SparkSession, base: str) -> DataFrame:
    """Repeated key values of every tested relation, with their record counts."""
    return quality.unique_failures(tested_relations(Sources(spark, base)))


def check_not_null_key(spark: SparkSession, base: str) -> DataFrame:
    """Null-key row counts of every tested relation that has any."""
    return quality.not_null_failures(tested_relations(Sources(spark, base)))


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every key test with its failure count and status; the summary is also published as a view."""
    return publish_view(quality.key_audit_of(tested_relations(Sources(spark, base))), "key_audit")


def source_freshness(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Staleness grade of each loaded sales and returns table against ``as_of`` (default: now, UTC)."""
    src = Sources(spark, base)
    at = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    tables = [(t, src[t]) for t in LOADED_TABLES if t != "inventory"]
    return quality.source_freshness(tables, at)


def orphan_keys_audit(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows whose foreign keys are missing from the delivered dimensions."""
    src = Sources(spark, base)
    facts = [(t, src[t], cols) for t, cols in FOREIGN_KEYS.items()]
    dims = {d: src[d].select(k) for d, k in DIMENSION_KEYS.items()}
    return quality.orphan_keys(facts, dims)


def schema_conformance_check(spark: SparkSession, base: str) -> DataFrame:
    """Found against declared columns and types of the twelve raw tables; fails on missing or mismatched ones."""
    src = Sources(spark, base)
    tables = [*LOADED_TABLES, "item", "promotion", "customers", "stores", "date_dim"]
    found = [(t, src.raw(t).schema) for t in tables]
    quality.require_conformance(found)
    return quality.schema_conformance(spark, found)


def store_sales_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw store sales lines unfit for the ledger, with the first rule each breaks.

    Clean and quarantined rows are written to one table partitioned by
    quality; the counts per reason are published as ``store_sales_quarantine_counts``.
    """
    path = new_location(spark, "store_sales_checked")
    out = builds.split_store_sales(spark, Sources(spark, base), path)
    publish_view(builds.quarantine_counts(spark, path), "store_sales_quarantine_counts")
    return out


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeats and re-delivered lines per raw fact table."""
    src = Sources(spark, base)
    out = None
    for table, key in NATURAL_KEYS.items():
        part = quality.delivery_repeats(table, src[table], key)
        out = part if out is None else out.unionAll(part)
    return out


def item_version_check(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping or doubly open versions of one product."""
    return quality.item_version_overlaps(Sources(spark, base)["item"])


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How late rows arrive after their business date, per table and month."""
    src = Sources(spark, base)
    stacked = None
    for table, key in BUSINESS_DATE_KEYS.items():
        part = src[table].select(F.lit(table).alias("table_name"), F.col(key).alias("date_sk"), "loaded_at")
        stacked = part if stacked is None else stacked.unionAll(part)
    return quality.late_arrivals(stacked, src["date_dim"])


def source_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls, distinct values, smallest and largest value of every column of the raw tables."""
    return profile.source_profile(Sources(spark, base), PROFILED_TABLES)
