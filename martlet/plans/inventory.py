"""Weekly stock-count reports and stock history.

Counts are keyed by (item, warehouse, count date). A pair has one row per
week at most, so windows partitioned by item and warehouse stay small however
much the facts grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.keys import from_micros, row_hash
from martlet.operators.scd import SnapshotError, history_of, openings
from martlet.operators.timeline import between_marks
from martlet.plans.channels import sales_lines
from martlet.plans.reports import with_date
from martlet.sources.parts import PartedTable
from martlet.sources.schemas import LOADED_AT
from martlet.sources.store import checkpointed
from martlet.sources.tables import Sources

# Weeks of demand history the cover estimate spreads sales over (three years).
DEMAND_WEEKS = 156


def _counts(src: Sources) -> DataFrame:
    return src["inventory"].select(
        F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
        F.col("inv_date_sk").alias("date_sk"), F.col("inv_quantity_on_hand").alias("quantity_on_hand"),
    ).where(F.col("quantity_on_hand").isNotNull())


def latest_on_hand(src: Sources) -> DataFrame:
    """Per item and warehouse: the latest count date key and the largest quantity counted then."""
    latest = _counts(src).groupBy("item_sk", "warehouse_sk").agg(
        F.max(F.struct("date_sk", "quantity_on_hand")).alias("m")
    )
    return latest.select("item_sk", "warehouse_sk", F.col("m.date_sk").alias("date_sk"),
                         F.col("m.quantity_on_hand").alias("quantity_on_hand"))


def inventory_latest_on_hand(src: Sources) -> DataFrame:
    """Most recent known stock on hand for every item and warehouse."""
    latest = with_date(latest_on_hand(src), src, "date_sk", "count_date", keep_unknown=True)
    return latest.select("item_sk", "warehouse_sk", "count_date", "quantity_on_hand")


def inventory_weekly_change(src: Sources) -> DataFrame:
    """Each count with the previous count of its item and warehouse and the change."""
    per_date = _counts(src).groupBy("item_sk", "warehouse_sk", "date_sk").agg(
        F.max("quantity_on_hand").alias("quantity_on_hand")
    )
    w = Window.partitionBy("item_sk", "warehouse_sk").orderBy("date_sk")
    changed = per_date.withColumn("previous_quantity", F.lag("quantity_on_hand").over(w)).withColumn(
        "change", F.col("quantity_on_hand") - F.col("previous_quantity")
    )
    dated = with_date(changed, src, "date_sk", "count_date", keep_unknown=True)
    return dated.select("item_sk", "warehouse_sk", "count_date", "quantity_on_hand", "previous_quantity", "change")


def daily_stock_levels(src: Sources) -> DataFrame:
    """Stock on hand for every item, warehouse and day: each count holds until the next one, the last until the latest count of all."""
    counts = with_date(_counts(src), src, "date_sk", "counted_on").groupBy("item_sk", "warehouse_sk", "counted_on").agg(
        F.max("quantity_on_hand").alias("quantity_on_hand"))
    latest = with_date(_counts(src), src, "date_sk", "counted_on").select(F.max("counted_on")).scalar()
    following = F.lead("counted_on").over(Window.partitionBy("item_sk", "warehouse_sk").orderBy("counted_on"))
    held = counts.withColumn("until", F.coalesce(F.date_sub(following, 1), latest))
    days = held.withColumn("day", F.explode(F.sequence("counted_on", "until")))
    return days.select("item_sk", "warehouse_sk", "day", "quantity_on_hand", "counted_on",
                       F.date_diff("day", "counted_on").alias("days_since_count"))


def stockout_weeks(src: Sources) -> DataFrame:
    """Per item: distinct (warehouse, week) counts that found it out of stock, and in how many warehouses."""
    zero = _counts(src).where(F.col("quantity_on_hand") == 0).select("item_sk", "warehouse_sk", "date_sk").distinct()
    return zero.groupBy("item_sk").agg(
        F.count(F.lit(1)).alias("stockouts"), F.countDistinct("warehouse_sk").alias("warehouses")
    )


def inventory_weeks_of_cover(src: Sources, weeks: int = DEMAND_WEEKS) -> DataFrame:
    """Weeks the latest stock lasts at the warehouse's catalog and web shipment rate."""
    on_hand = latest_on_hand(src)
    demand = (
        sales_lines(src, ["item_sk", "warehouse_sk", "quantity"], channels=("catalog", "web"))
        .where(F.col("warehouse_sk").isNotNull())
        .groupBy("item_sk", "warehouse_sk")
        .agg(F.sum("quantity").alias("shipped"))
    )
    joined = on_hand.join(demand, ["item_sk", "warehouse_sk"], "left")
    weekly = (F.coalesce(F.col("shipped"), F.lit(0)).cast("double") / F.lit(float(weeks)))
    return joined.select(
        "item_sk", "warehouse_sk", F.col("quantity_on_hand").alias("on_hand"), weekly.alias("weekly_demand"),
        F.when(weekly == 0, F.lit(None).cast("double")).otherwise(F.col("quantity_on_hand") / weekly)
        .alias("weeks_of_cover"),
    )


# --- counts against movements ---------------------------------------------------------

def _movement(df: DataFrame, prefix: str, date: str, quantity: str, name: str) -> DataFrame:
    """Units moved per item, warehouse and day; rows that repeat another in all but their load time count once."""
    keys = {"item_sk": f"{prefix}_item_sk", "warehouse_sk": f"{prefix}_warehouse_sk", "date_sk": f"{prefix}_{date}"}
    rows = df.where(" and ".join(f"{c} is not null" for c in keys.values()) + f" and {prefix}_{quantity} is not null")
    once = rows.groupBy(
        *[F.col(c).alias(k) for k, c in keys.items()], F.col(f"{prefix}_{quantity}").alias(name),
        row_hash([c for c in df.columns if c != LOADED_AT]).alias("__row"),
    ).agg(F.lit(1))
    return once.groupBy(*keys).agg(F.sum(name).alias(name))


def stock_reconciliation(src: Sources) -> DataFrame:
    """Each stock count with the one before it, what was shipped and returned in between, and what that leaves unexplained.

    Counts and movements are laid on one time line per item and warehouse, so
    every movement falls between exactly two counts (or outside all of them).
    """
    counts = _counts(src).groupBy("item_sk", "warehouse_sk", "date_sk").agg(
        F.max("quantity_on_hand").alias("quantity_on_hand"))
    parts = [
        counts, _movement(src["catalog_sales"], "cs", "ship_date_sk", "quantity", "shipped"),
        _movement(src["web_sales"], "ws", "ship_date_sk", "quantity", "shipped"),
        _movement(src["catalog_returns"], "cr", "returned_date_sk", "return_quantity", "returned"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = stacked.groupBy("item_sk", "warehouse_sk", "date_sk").agg(
        F.max("quantity_on_hand").alias("quantity_on_hand"), F.sum("shipped").alias("shipped"),
        F.sum("returned").alias("returned"),
    )
    periods = between_marks(days, STOCK_KEY, "date_sk", F.col("quantity_on_hand").isNotNull(), ["shipped", "returned"],
                            ["quantity_on_hand"])
    return periods.select(
        "item_sk", "warehouse_sk", "previous_date_sk", F.col("date_sk").alias("count_date_sk"),
        F.col("previous_quantity_on_hand").alias("previous_quantity"), "quantity_on_hand", "shipped", "returned",
        (F.col("quantity_on_hand") - F.col("previous_quantity_on_hand") + F.col("shipped") - F.col("returned"))
        .alias("unexplained"),
    )


# --- type-2 history of stock levels --------------------------------------------------

STOCK_KEY = ("item_sk", "warehouse_sk")
STOCK_CHECK = ("quantity_on_hand",)


def stock_runs(src: Sources) -> DataFrame:
    """Weekly counts as snapshot runs: run time = the count day at 00:00 UTC; exact repeats once."""
    counts = src["inventory"].select(
        F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
        F.col("inv_quantity_on_hand").alias("quantity_on_hand"), F.col("inv_date_sk").alias("date_sk"),
    )
    dated = with_date(counts, src, "date_sk", "count_date")
    return dated.select("item_sk", "warehouse_sk", "quantity_on_hand",
                        F.to_timestamp(F.col("count_date")).alias("run_at")).dropDuplicates()


def record_stock_runs(table: PartedTable, runs: DataFrame) -> None:
    """Add every run of ``runs`` that ``table`` lacks as a version of its own.

    A version is stored as the stock levels that its run opened, in a folder
    that no later run touches. Runs that were missed are worked out together and
    recorded in their order. A run in which a key has two quantities is refused,
    with all that follow; those before it are recorded. So is a run that is
    earlier than one recorded already.
    """
    at = F.unix_micros("run_at")
    known = {int(mark) for mark in table.marks()}
    times = sorted(r[0] for r in runs.select(at).distinct().collect())
    pending = [t for t in times if t not in known]
    if pending and known and pending[0] < max(known):
        raise SnapshotError(f"run at {from_micros(pending[0])} is earlier than the last run at {from_micros(max(known))}")
    new = checkpointed(runs.where(at > max(known)) if known else runs)
    torn = new.groupBy(*STOCK_KEY, "run_at").agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(F.min(at)).first()[0]
    good = [t for t in pending if torn is None or t < torn]
    if good:
        opened = openings(stock_levels_opened(table), new.where(at <= good[-1]), STOCK_KEY, STOCK_CHECK)
        n = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
        folders = table.write(opened.hint("rebalance", n, "run_at"), at.cast("string"))
        table.commit([(str(t), {str(t): folders[str(t)]} if str(t) in folders else {}) for t in good])
    if torn is not None:
        raise SnapshotError(f"an item has two quantities in one warehouse in the run at {from_micros(torn)}")


def stock_levels_opened(table: PartedTable, version: int | None = None) -> DataFrame:
    return table.read("item_sk long, warehouse_sk long, quantity_on_hand int, run_at timestamp", version=version)


def stock_history(table: PartedTable, version: int | None = None) -> DataFrame:
    """The type-2 history after the last run, or after an earlier ``version``."""
    return history_of(stock_levels_opened(table, version), STOCK_KEY)
