"""The sales and returns unions and the signed transaction ledger.

Three rule sets share one code path:

* ``warehouse rules`` (default): the ledger exactly as the warehouse build computes
  it, slips included: in the returns union ``call_center_sk`` lands in
  ``store_sk`` (so store returns lose their store and catalog returns look up
  the store sharing their call-centre number), catalog returns keep their
  amount under ``return_amount`` and so get a null ``transaction_amount``, and
  line ids hash only item and number, so a sale and its return share an id.
* ``corrected``: store returns keep their store, catalog returns carry their
  call centre and amount, and ids hash the transaction type first.

Capping (the warehouse build keeps a fixed number of rows per fact table) is
independent of the rule set.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.keys import signed_amount
from martlet.operators.lookup import lookup
from martlet.operators.union import union_relations
from martlet.plans.staging import stage
from martlet.sources.tables import Sources

LEDGER_COLUMNS = (
    "transaction_id", "customer_sk", "transaction_type", "item_sk", "call_center_sk", "store_sk",
    "transaction_amount", "first_name", "last_name", "is_preferred_customer", "gender",
    "store_name", "city", "state", "transaction_date",
)

SALES_COLUMNS = ("sale_id", "transaction_type", "item_sk", "customer_sk", "call_center_sk", "store_sk",
                 "sales_price", "sold_date_sk")
RETURNS_COLUMNS = ("return_id", "transaction_type", "item_sk", "customer_sk", "store_sk", "return_amt",
                   "return_date_sk")
RETURNS_COLUMNS_CORRECTED = ("return_id", "transaction_type", "item_sk", "customer_sk", "call_center_sk",
                             "store_sk", "return_amt", "return_date_sk")


@dataclass(frozen=True)
class StagedFacts:
    store_sales: DataFrame
    catalog_sales: DataFrame
    web_sales: DataFrame
    store_returns: DataFrame
    catalog_returns: DataFrame
    web_returns: DataFrame


FACTS = ("store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns", "web_returns")


def stage_facts(src, capped: bool, corrected: bool = False, keep_loaded_at: bool = False) -> StagedFacts:
    """Stage the six fact tables of ``src`` (anything mapping a table name to a DataFrame).

    With caps, each table's cap needs one small counting job; the six are
    submitted together so they share the cluster instead of running in turn.
    """
    def one(t: str) -> DataFrame:
        return stage(src[t], t, capped=capped, corrected=corrected, keep_loaded_at=keep_loaded_at)

    if not capped:
        return StagedFacts(**{t: one(t) for t in FACTS})
    with ThreadPoolExecutor(max_workers=len(FACTS)) as pool:
        staged = dict(zip(FACTS, pool.map(one, FACTS)))
    return StagedFacts(**staged)


def sales_superset(facts: StagedFacts) -> DataFrame:
    """All staged sales stacked by column name (catalog, store, web), tagged by source."""
    return union_relations(
        [("stage_catalog_sales", facts.catalog_sales), ("stage_store_sales", facts.store_sales),
         ("stage_web_sales", facts.web_sales)]
    )


def returns_superset(facts: StagedFacts) -> DataFrame:
    """All staged returns stacked by column name (catalog, store, web), tagged by source."""
    return union_relations(
        [("stage_catalog_returns", facts.catalog_returns), ("stage_store_returns", facts.store_returns),
         ("stage_web_returns", facts.web_returns)]
    )


def _extra(u: DataFrame, extra: tuple[str, ...]) -> list[str]:
    if not extra:
        return []
    return [c for c in extra if c in u.columns]


def sales_unioned(facts: StagedFacts, extra: tuple[str, ...] = ()) -> DataFrame:
    """Eight-column sales: the store customer, else the billed one (never the shipped-to one)."""
    u = sales_superset(facts)
    return u.select(
        "sale_id", "transaction_type", "item_sk",
        F.coalesce("customer_sk", "bill_customer_sk").alias("customer_sk"),
        "call_center_sk", "store_sk", "sales_price", "sold_date_sk", *_extra(u, extra),
    )


def returns_unioned(facts: StagedFacts, corrected: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Returns with one customer: the store customer, else the returning one.

    Warehouse rules: seven columns, ``store_sk`` holds the call centre and
    ``return_amt`` is null on catalog returns. Corrected: eight columns with
    both keys and the catalog amount.
    """
    u = returns_superset(facts)
    customer = F.coalesce("customer_sk", "returning_customer_sk").alias("customer_sk")
    if not corrected:
        return u.select(
            "return_id", "transaction_type", "item_sk", customer,
            F.col("call_center_sk").alias("store_sk"), "return_amt", "return_date_sk", *_extra(u, extra),
        )
    return u.select(
        "return_id", "transaction_type", "item_sk", customer, "call_center_sk", "store_sk",
        F.coalesce("return_amt", "return_amount").alias("return_amt"), "return_date_sk", *_extra(u, extra),
    )


def ledger_from_unions(sales: DataFrame, returns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The signed ledger from the sales and returns unions, with both date keys."""
    unioned = union_relations([("returns", returns), ("sales", sales)], source_column=None)
    return unioned.select(
        F.coalesce("sale_id", "return_id").alias("transaction_id"),
        "customer_sk", "transaction_type", "item_sk", "call_center_sk", "store_sk",
        signed_amount("sales_price", "return_amt").alias("transaction_amount"),
        "sold_date_sk", "return_date_sk", *_extra(unioned, extra),
    )


def ledger_unenriched(facts: StagedFacts, corrected: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The signed ledger before lookups: one row per sale or return line, with both date keys."""
    return ledger_from_unions(sales_unioned(facts, extra), returns_unioned(facts, corrected, extra), extra)


def enrich(
    ledger: DataFrame, customers: DataFrame, stores: DataFrame, date_dim: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Add customer, store and date attributes with left lookups.

    The transaction date is the sold date, else the return date. Each ledger
    row has exactly one of the two keys set (sales carry no return date and
    returns no sold date), so one lookup on whichever is set gives the same
    rows as two lookups, fan-out on repeated date keys included.
    """
    keyed = ledger.withColumn("__date_key", F.coalesce("sold_date_sk", "return_date_sk"))
    with_dates = lookup(keyed, date_dim, "__date_key", "d_date_sk", {"d_date": "transaction_date"})
    with_stores = lookup(with_dates, stores, "store_sk", "store_sk",
                         ["store_name", "city", "state"])
    with_customers = lookup(with_stores, customers, "customer_sk", "customer_sk",
                            ["first_name", "last_name", "is_preferred_customer", "gender"])
    return with_customers.select(*LEDGER_COLUMNS, *_extra(with_customers, extra))


def transactions(src, capped: bool = True, corrected: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The enriched signed ledger from raw tables (batch or streaming sources)."""
    facts = stage_facts(src, capped=capped, corrected=corrected, keep_loaded_at="loaded_at" in extra)
    return enrich(ledger_unenriched(facts, corrected, extra), src["customers"], src["stores"], src["date_dim"], extra)


def by_date(ledger: DataFrame) -> DataFrame:
    """``ledger`` rebalanced on its transaction date over the session's shuffle partition count.

    Used before writing a ledger partitioned by date: each date lands in one
    writer task (adaptive execution splits a date too large for one), so a
    date gets one file instead of one per task.
    """
    n = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ledger.hint("rebalance", n, "transaction_date")
