"""Staging, union and ledger jobs.

Each job reads the raw tables under ``base`` (one Parquet data set per table),
builds its model, publishes it as a session view under the job's name and
returns it. Ledgers that later jobs read are also written as tables
partitioned by transaction date under the session's storage root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import marts
from martlet.plans.marts import by_date
from martlet.plans.quality import checked_sources, key_audit_of
from martlet.plans.reports import ledger_reconciliation as reconciled
from martlet.plans.staging import stage
from martlet.sources.store import new_location, stored
from martlet.sources.schemas import declared_schema
from martlet.sources.tables import Sources, publish_view

LOOKUPS = ("customers", "stores", "date_dim")


def ledger_sources(spark: SparkSession, base: str) -> Sources:
    """All that a ledger is built from, its columns checked."""
    return checked_sources(spark, base, (*marts.FACTS, *LOOKUPS))


def write_ledger(spark: SparkSession, ledger: DataFrame, name: str) -> DataFrame:
    """Write ``ledger`` partitioned by transaction date to a new location and read it back.

    The rows are rebalanced on the date before the write: adaptive execution
    keeps each date in as few files as its size allows, splits a busy date
    over several writer tasks and merges quiet ones, instead of every task
    writing a small file for every date it happens to hold.
    """
    path = new_location(spark, name)
    by_date(ledger).write.partitionBy("transaction_date").parquet(path)
    return spark.read.schema(ledger.schema).parquet(path).select(*ledger.columns)


# --- staging -----------------------------------------------------------------

def _stage_job(spark: SparkSession, base: str, table: str) -> DataFrame:
    return publish_view(stage(checked_sources(spark, base, [table])[table], table), f"stage_{table}")


def stage_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """Capped store sales with hashed line id and channel tag."""
    return _stage_job(spark, base, "store_sales")


def stage_catalog_sales(spark: SparkSession, base: str) -> DataFrame:
    """Capped catalog sales with hashed line id and channel tag."""
    return _stage_job(spark, base, "catalog_sales")


def stage_web_sales(spark: SparkSession, base: str) -> DataFrame:
    """Capped web sales with hashed line id and channel tag."""
    return _stage_job(spark, base, "web_sales")


def stage_store_returns(spark: SparkSession, base: str) -> DataFrame:
    """Capped store returns with hashed line id and channel tag."""
    return _stage_job(spark, base, "store_returns")


def stage_catalog_returns(spark: SparkSession, base: str) -> DataFrame:
    """Capped catalog returns with hashed line id and channel tag."""
    return _stage_job(spark, base, "catalog_returns")


def stage_web_returns(spark: SparkSession, base: str) -> DataFrame:
    """Capped web returns with hashed line id and channel tag."""
    return _stage_job(spark, base, "web_returns")


def stage_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Capped weekly stock counts with hashed count id."""
    return _stage_job(spark, base, "inventory")


def stage_date_dim(spark: SparkSession, base: str) -> DataFrame:
    """The calendar dimension under short names."""
    return _stage_job(spark, base, "date_dim")


def stage_item(spark: SparkSession, base: str) -> DataFrame:
    """The versioned item dimension under short names."""
    return _stage_job(spark, base, "item")


def stage_promotion(spark: SparkSession, base: str) -> DataFrame:
    """The promotion dimension under short names."""
    return _stage_job(spark, base, "promotion")


def stage_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse dimension under short names."""
    return _stage_job(spark, base, "warehouse")


def stage_catalog_page(spark: SparkSession, base: str) -> DataFrame:
    """The catalog page dimension under short names."""
    return _stage_job(spark, base, "catalog_page")


def stage_web_site(spark: SparkSession, base: str) -> DataFrame:
    """The web site dimension; its columns keep their names."""
    return _stage_job(spark, base, "web_site")


def stage_dimension_at(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stage a dimension delivered at ``path``, outside the folder of the other tables."""
    raw = spark.read.schema(declared_schema(table)).parquet(path)
    return publish_view(stage(raw, table), f"stage_{table}")


# --- unions and ledgers ------------------------------------------------------

def sales_unioned(spark: SparkSession, base: str) -> DataFrame:
    """Capped staged sales of all channels in eight columns."""
    facts = marts.stage_facts(checked_sources(spark, base, marts.FACTS), capped=True)
    return publish_view(marts.sales_unioned(facts), "sales_unioned")


def returns_unioned(spark: SparkSession, base: str) -> DataFrame:
    """Capped staged returns of all channels in seven columns, warehouse rules."""
    facts = marts.stage_facts(checked_sources(spark, base, marts.FACTS), capped=True)
    return publish_view(marts.returns_unioned(facts), "returns_unioned")


def sales_superset(spark: SparkSession, base: str) -> DataFrame:
    """Capped staged sales stacked into the superset of their columns."""
    facts = marts.stage_facts(checked_sources(spark, base, marts.FACTS), capped=True)
    return publish_view(marts.sales_superset(facts), "sales_superset")


def returns_superset(spark: SparkSession, base: str) -> DataFrame:
    """Capped staged returns stacked into the superset of their columns."""
    facts = marts.stage_facts(checked_sources(spark, base, marts.FACTS), capped=True)
    return publish_view(marts.returns_superset(facts), "returns_superset")


def ledger_unenriched(spark: SparkSession, base: str) -> DataFrame:
    """Every sale and return line, signed, before lookups, with its date keys."""
    facts = marts.stage_facts(checked_sources(spark, base, marts.FACTS), capped=False)
    return publish_view(marts.ledger_unenriched(facts), "ledger_unenriched")


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """The ledger as the warehouse build makes it: capped facts, warehouse rules.

    Also runs the key checks on ``transaction_id``, stores their results and
    publishes them as the view ``transactions_key_checks``.
    """
    # Stored first, so that the checks and the caller read the ledger instead of building it again.
    ledger = publish_view(stored(marts.transactions(ledger_sources(spark, base), capped=True), "transactions"), "transactions")
    checks = key_audit_of([("transactions", "transaction_id", ledger)])
    publish_view(stored(checks, "transactions_key_checks"), "transactions_key_checks")
    return ledger


def transactions_duplicate(spark: SparkSession, base: str) -> DataFrame:
    """The same ledger published under a second name for another consumer group."""
    ledger = marts.transactions(ledger_sources(spark, base), capped=True)
    return publish_view(ledger, "transactions_duplicate")


def transactions_uncapped(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rules over every fact row, written partitioned by transaction date."""
    ledger = marts.transactions(ledger_sources(spark, base), capped=False)
    return publish_view(write_ledger(spark, ledger, "transactions_uncapped"), "transactions_uncapped")


def transactions_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Corrected rules over every fact row, written partitioned by transaction date."""
    ledger = marts.transactions(ledger_sources(spark, base), capped=False, corrected=True)
    return publish_view(write_ledger(spark, ledger, "transactions_corrected"), "transactions_corrected")


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """The written uncapped ledger against the raw facts: rows and amounts per transaction type and date."""
    src = ledger_sources(spark, base)
    return reconciled(src, write_ledger(spark, marts.transactions(src, capped=False), "ledger_reconciled"))
