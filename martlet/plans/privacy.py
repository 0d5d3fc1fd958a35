"""Removal of personal data from stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.parts import PartedTable
from martlet.sources.store import checkpointed

#: What the ledger and the customer table hold about a person.
PERSONAL = ("first_name", "last_name", "is_preferred_customer", "gender")

#: Customers without a transaction in so many days before the reference date are inactive.
INACTIVE_AFTER_DAYS = 730

NO_MONTH = "none"


def month_part() -> Column:
    """The part of a ledger stored by month that a row belongs to."""
    return F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit(NO_MONTH))


def _purged(rows: DataFrame, inactive: DataFrame) -> DataFrame:
    """``rows`` with nulls in place of what they hold about ``inactive`` customers."""
    marked = rows.join(inactive.withColumn("_inactive_", F.lit(True)), "customer_sk", "left")
    return marked.withColumns({c: F.when(F.col("_inactive_").isNull(), F.col(c)) for c in PERSONAL}).select(*rows.columns)


def purge_inactive(ledger: PartedTable, ledger_schema, customers: PartedTable, customers_schema, as_of: dt.date | None = None) -> None:
    """Null the personal columns of inactive customers in a ledger stored by month and in the stored customers.

    ``as_of`` defaults to the ledger's latest transaction date. Customers
    without any dated row stay as they are. Rows of inactive customers are old or
    undated, so only those months are read and replaced. Activity follows from
    dates alone, which the purge keeps: a run that was stopped can be repeated.

    Replaced folders are no longer part of the tables but still hold the names.
    ``PartedTable.replaced`` lists them, for whoever keeps the storage to delete.
    """
    last = ledger.read(ledger_schema).where("customer_sk is not null and transaction_date is not null").groupBy("customer_sk").agg(
        F.max("transaction_date").alias("last"))
    last = checkpointed(last)
    as_of = as_of or last.agg(F.max("last")).first()[0]
    if as_of is None:
        return
    active_from = as_of - dt.timedelta(days=INACTIVE_AFTER_DAYS)
    inactive = last.where(F.col("last") < F.lit(active_from)).select("customer_sk")
    old = [p for p in ledger.parts() if p == NO_MONTH or p <= f"{active_from:%Y-%m}"]
    if old:
        purged = _purged(ledger.read(ledger_schema, old), inactive)
        ledger.commit([(as_of.isoformat(), ledger.write(purged, month_part()))])
    customers.commit([(as_of.isoformat(), customers.write(_purged(customers.read(customers_schema), inactive), F.lit("all")))])
