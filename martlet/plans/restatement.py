"""How reported figures change after the fact, as late rows and corrections are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.plans.channels import sales_lines
from martlet.plans.reports import with_date, zero
from martlet.sources.store import checkpointed
from martlet.sources.tables import Sources


def _utc_month(at: str) -> Column:
    """The month of a timestamp in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")), "month")


def revenue_restatement(src: Sources) -> DataFrame:
    """Revenue of each month of sale as it stood at the end of every month with loads.

    A ticket or order line stands as its latest delivery so far. Each delivery
    adds its amount in the month in which it is loaded, and takes it back in the
    one in which the next delivery replaces it, so no line is counted once for every later month.
    """
    lines = sales_lines(src, ["item_sk", "number", "loaded_at", "ext_sales_price", "sold_date_sk"])
    key = ("channel", "item_sk", "number")
    # The largest struct is the latest delivery, then the largest amount and date key; nulls are smallest.
    stands = lines.groupBy(*key, _utc_month("loaded_at").alias("loaded")).agg(
        F.max(F.struct("loaded_at", "ext_sales_price", "sold_date_sk")).alias("d"))
    replaced = F.lead("loaded").over(Window.partitionBy(*key).orderBy("loaded"))
    stands = stands.select("loaded", replaced.alias("replaced"), "d.sold_date_sk", F.coalesce("d.ext_sales_price", zero()).alias("amount"))
    dated = with_date(stands, src, "sold_date_sk", "day", keep_unknown=True)
    change = F.explode(F.array(
        F.struct(F.col("loaded").alias("as_of_month"), F.lit(1).alias("lines"), F.col("amount").alias("revenue")),
        F.struct(F.col("replaced").alias("as_of_month"), F.lit(-1).alias("lines"), (-F.col("amount")).alias("revenue")),
    ))
    changes = dated.select(F.trunc("day", "month").alias("month"), change.alias("c")).select("month", "c.*").where("as_of_month is not null")
    # One row per pair of months at most, so what follows is small.
    steps = checkpointed(changes.groupBy("month", "as_of_month").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    loads = steps.select(F.collect_set("as_of_month")).scalar()
    grid = steps.where("month is not null").select("month").distinct().withColumn("loads", loads)
    grid = grid.select("month", F.explode("loads").alias("as_of_month"))
    by_month = Window.partitionBy("month").orderBy("as_of_month")
    standing = grid.join(steps, ["month", "as_of_month"], "left").select(
        "month", "as_of_month", F.sum("lines").over(by_month).alias("lines"),
        F.sum("revenue").over(by_month).cast("decimal(17,2)").alias("revenue"),
    ).where("lines > 0")
    before = F.coalesce(F.lag("revenue").over(by_month), F.lit(0).cast("decimal(17,2)"))
    return standing.withColumn("change", (F.col("revenue") - before).cast("decimal(18,2)"))
