"""Stored and restartable builds: merges, backfills, histories, run stamps, the nightly build, streams.

Each job keeps its tables in a location it is given, or in a new folder under
the session's storage root (``spark.checkpoint.dir``) when none is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.jobs.ledger import ledger_sources
from martlet.plans import builds, history, inventory, marts, privacy, quality
from martlet.plans.quality import checked_sources
from martlet.plans.staging import stage
from martlet.sources.parts import PartedTable, merge_latest
from martlet.sources.store import VersionedTable, new_location, stored, try_read
from martlet.sources.tables import publish_view
from martlet.streaming import feeds

# Default run times of the run-stamp snapshot sequence: three daily builds.
RUN_STAMP_TIMES = (dt.datetime(2024, 1, 1, 6, 0), dt.datetime(2024, 1, 2, 6, 0), dt.datetime(2024, 1, 3, 6, 0))

# Default backfill range.
BACKFILL_FIRST_DAY = dt.date(2022, 11, 1)
BACKFILL_LAST_DAY = dt.date(2022, 12, 31)


def incremental_ledger_merge(spark: SparkSession, base: str, location: str | None = None,
                             cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """The stored ledger after merging fact loads batch by batch up to the last cutoff.

    Default cutoffs: each New Year across the loads, then the newest load time.
    """
    src = ledger_sources(spark, base)
    cuts = cutoffs if cutoffs is not None else builds.yearly_cutoffs(src)
    return builds.merge_ledger_batches(spark, src, location or new_location(spark, "ledger_merged"), cuts)


def ledger_date_backfill(spark: SparkSession, base: str, first_day: dt.date = BACKFILL_FIRST_DAY,
                         last_day: dt.date = BACKFILL_LAST_DAY, path: str | None = None) -> DataFrame:
    """Rebuild the stored ledger's dates in ``[first_day, last_day]``; returns the rows of those dates.

    Without ``path`` the full uncapped ledger is first stored at a new
    location, in one part per transaction date, and then backfilled.
    """
    src = ledger_sources(spark, base)
    table = PartedTable(spark, path or new_location(spark, "ledger_by_date"))
    if path is None:
        builds.store_by_date(table, marts.transactions(src, capped=False))
    return builds.backfill_dates(table, src, first_day, last_day)


def store_sales_latest(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Raw store sales upserted into a table keyed by ticket line; the latest delivery wins."""
    table = PartedTable(spark, location or new_location(spark, "store_sales_latest"))
    rows = checked_sources(spark, base, ["store_sales"])["store_sales"]
    merge_latest(table, rows, ("ss_item_sk", "ss_ticket_number"), "loaded_at")
    return table.read(rows.schema)


def run_stamp(spark: SparkSession, base: str, run_at: dt.datetime | None = None, run_id: int = -1,
              location: str | None = None) -> DataFrame:
    """The stores table stamped with build time, run id and hashed key, stored as a full rebuild."""
    at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = history.stamp_run(checked_sources(spark, base, ["stores"])["stores"], ["store_sk"], at, run_id)
    table = VersionedTable(spark, location or new_location(spark, "run_stamp"))
    table.commit(stamped, mark=at.isoformat())
    return table.read(stamped.schema)


def run_stamp_snapshot(spark: SparkSession, base: str, run_times=RUN_STAMP_TIMES, run_id: int = -1,
                       location: str | None = None) -> DataFrame:
    """Type-2 history of the run-stamp table over successive builds, keyed and checked on its hashed key.

    Started again at the same location, it goes on after the last committed run.
    """
    root = location or new_location(spark, "run_stamp_history")
    stamps = VersionedTable(spark, f"{root}/run_stamp")
    snaps = VersionedTable(spark, f"{root}/snapshot")
    stores = checked_sources(spark, base, ["stores"])["stores"]
    head = snaps.latest()
    done = dt.datetime.fromisoformat(head[2]) if head else None
    for at in sorted(run_times):
        if done is not None and at <= done:
            continue
        stamped = history.stamp_run(stores, ["store_sk"], at, run_id)
        stamps.commit(stamped, mark=at.isoformat())
        history.snapshot_into(snaps, stamps.read(stamped.schema), ["unique_key"], ["unique_key"], at)
    return snaps.read()


def inventory_level_history(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Type-2 history of stock on hand, with one committed version per weekly count.

    Started again at the same location, it goes on after the last recorded count.
    """
    src = checked_sources(spark, base, ("inventory", "date_dim"))
    table = PartedTable(spark, location or new_location(spark, "inventory_level_history"))
    inventory.record_stock_runs(table, inventory.stock_runs(src))
    return inventory.stock_history(table)


def inactive_customer_purge(spark: SparkSession, base: str, as_of: dt.date | None = None, location: str | None = None) -> DataFrame:
    """The stored ledger without the personal data of customers who have been inactive for two years.

    The corrected ledger and the customers are stored below ``location`` first,
    unless an earlier run has left them there. Both are purged.
    """
    root = location or new_location(spark, "purged")
    src = ledger_sources(spark, base)
    rows, people = marts.transactions(src, capped=False, corrected=True), src["customers"]
    ledger, customers = PartedTable(spark, f"{root}/ledger"), PartedTable(spark, f"{root}/customers")
    if ledger.latest() is None:
        ledger.commit([("", ledger.write(marts.by_date(rows), privacy.month_part()))])
    if customers.latest() is None:
        customers.commit([("", customers.write(people, F.lit("all")))])
    privacy.purge_inactive(ledger, rows.schema, customers, people.schema, as_of)
    return ledger.read(rows.schema)


# --- nightly build ------------------------------------------------------------------

STAGED_FOR_BUILD = ("store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns", "web_returns",
                    "inventory", "date_dim", "item", "promotion")
BUILD_LOG_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
])


def nightly_build(spark: SparkSession, base: str, run_at: dt.datetime | None = None, run_id: int = -1,
                  location: str | None = None) -> DataFrame:
    """Build every model in dependency order and report rows per model.

    Each model is written under the build folder and then logged; downstream
    models read their inputs from those stored tables. A restart with the
    same location skips logged models and rebuilds only the others. After the
    models: the run stamp is snapshotted and the key audit runs over the
    stored models (published as the view ``nightly_key_audit``).
    """
    at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    root = location or new_location(spark, "nightly_build")
    log_path = f"{root}/_built"
    src = checked_sources(spark, base, (*STAGED_FOR_BUILD, "customers", "stores"))

    def logged() -> dict[str, tuple[int, str]]:
        log = try_read(spark, log_path, BUILD_LOG_SCHEMA)
        return {} if log is None else {r["model"]: (r["row_count"], r["path"]) for r in log.collect()}

    done = logged()

    def build(model: str, make) -> DataFrame:
        if model not in done:
            # A new folder per attempt: a restart never writes over what an earlier attempt left.
            path = f"{root}/{model}-{uuid.uuid4().hex[:8]}"
            make().write.parquet(path)
            count = spark.read.parquet(path).count()
            spark.createDataFrame([(model, count, path)], BUILD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
                log_path)
            done[model] = (count, path)
        return spark.read.parquet(done[model][1])

    staged = {t: build(f"stage_{t}", lambda t=t: stage(src[t], t)) for t in STAGED_FOR_BUILD}
    facts = marts.StagedFacts(**{t: staged[t] for t in marts.StagedFacts.__dataclass_fields__})
    sales = build("sales_unioned", lambda: marts.sales_unioned(facts))
    returns = build("returns_unioned", lambda: marts.returns_unioned(facts))

    def ledger() -> DataFrame:
        return marts.enrich(marts.ledger_from_unions(sales, returns), src["customers"], src["stores"], src["date_dim"])

    tx = build("transactions", ledger)
    build("transactions_duplicate", ledger)
    stamped = build("run_stamp", lambda: history.stamp_run(src["stores"], ["store_sk"], at, run_id))
    history.snapshot_into(VersionedTable(spark, f"{root}/run_stamp_snapshot"), stamped, ["unique_key"],
                          ["unique_key"], at)
    audit = quality.key_audit_of([
        *[(f"stage_{t}", k, staged[t]) for t, k in (
            ("store_sales", "sale_id"), ("catalog_sales", "sale_id"), ("web_sales", "sale_id"),
            ("store_returns", "return_id"), ("catalog_returns", "return_id"), ("web_returns", "return_id"),
            ("inventory", "inventory_sk"), ("item", "item_sk"), ("promotion", "promotion_sk"))],
        ("sales_unioned", "sale_id", sales), ("returns_unioned", "return_id", returns),
        ("transactions", "transaction_id", tx),
    ])
    publish_view(stored(audit, "nightly_key_audit"), "nightly_key_audit")
    rows = [(m, c) for m, (c, _) in logged().items()]
    return spark.createDataFrame(rows, "model string, row_count bigint")


# --- streams ----------------------------------------------------------------------------

def streaming_ledger(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """The ledger appended by a stream over the fact files, surviving restarts."""
    root = location or new_location(spark, "streaming_ledger")
    return feeds.stream_ledger(spark, base, f"{root}/ledger", f"{root}/_checkpoint")


def streaming_sales_dedupe(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Store sales stream with repeated deliveries dropped (the one loaded first is kept)."""
    root = location or new_location(spark, "streaming_sales_dedupe")
    return feeds.stream_sales_dedupe(spark, base, f"{root}/sales", f"{root}/_checkpoint")


def streaming_refund_control(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Returned lines held against their sales as both arrive."""
    root = location or new_location(spark, "streaming_refund_control")
    return feeds.stream_refund_control(spark, base, f"{root}/lines", f"{root}/_checkpoint")


def streaming_daily_channel_totals(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Per-day, per-channel sales totals kept current from the three sales streams."""
    root = location or new_location(spark, "streaming_daily_totals")
    return feeds.stream_daily_channel_totals(spark, base, f"{root}/totals", f"{root}/_checkpoint")


def seed_load(spark: SparkSession, path: str, schema: T.StructType | str, location: str | None = None) -> DataFrame:
    """Load a seed CSV under its declared schema and store it as the seed table."""
    seed = history.load_seed(spark, path, schema)
    table = VersionedTable(spark, location or new_location(spark, "seed"))
    table.commit(seed)
    return table.read(seed.schema if isinstance(schema, str) else schema)
