"""Item-level analytics: current versions, baskets, frequent item sets, heavy hitters.

Basket mining uses Spark's parallel FP-growth: each ticket becomes the set of
its distinct items (bounded by the item dimension, which does not grow with
sales), and the miner partitions the work by item. Pairs alone come from a join
of the frequent items of each ticket, without any larger set.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.timeline import as_of, disjoint_periods
from martlet.plans.channels import sales_lines
from martlet.plans.reports import with_date, zero
from martlet.sources.store import checkpointed
from martlet.sources.tables import Sources


def item_current_version(src: Sources) -> DataFrame:
    """Per business item id: the open version, else (none or several open) the latest start, then largest key."""
    item = src["item"]
    fields = F.struct(
        F.col("i_rec_start_date").alias("rec_start_date"), F.col("i_item_sk").alias("item_sk"),
        F.col("i_current_price").alias("current_price"), F.col("i_brand").alias("brand"),
        F.col("i_category").alias("category"),
    )
    is_open = F.col("i_rec_end_date").isNull()
    g = item.groupBy(F.col("i_item_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count(F.when(is_open, 1)).alias("open_versions"),
        F.max(F.when(is_open, fields)).alias("open_pick"),
        F.max(fields).alias("latest_pick"),
    )
    pick = F.when(F.col("open_versions") == 1, F.col("open_pick")).otherwise(F.col("latest_pick"))
    return g.select(
        "item_id", pick["item_sk"].alias("item_sk"), pick["rec_start_date"].alias("rec_start_date"),
        pick["current_price"].alias("current_price"), pick["brand"].alias("brand"),
        pick["category"].alias("category"), "version_count",
    )


def store_baskets(src: Sources) -> DataFrame:
    """(ticket, items): the distinct items of each store ticket; repeated lines add nothing."""
    ss = src["store_sales"].select("ss_ticket_number", "ss_item_sk").where(F.col("ss_item_sk").isNotNull())
    return ss.groupBy("ss_ticket_number").agg(F.array_sort(F.collect_set("ss_item_sk")).alias("items"))


def _frequent(baskets: DataFrame, min_count: int, partitions: int | None = None) -> DataFrame:
    """All item sets on at least ``min_count`` baskets: (items ascending, tickets)."""
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, tickets bigint")
    # FP-growth keeps sets with count >= ceil(minSupport * n); half a ticket of
    # slack keeps floating point from moving that bound.
    support = min(1.0, max(0.0, (min_count - 0.5) / n))
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select("items"))
    return model.freqItemsets.select(
        F.array_sort(F.col("items").cast("array<bigint>")).alias("items"), F.col("freq").cast("long").alias("tickets")
    ).where(F.col("tickets") >= min_count)


def frequent_itemsets(src: Sources, min_support: float = 0.001) -> DataFrame:
    """Item sets on at least ``min_support`` of the distinct store tickets."""
    baskets = store_baskets(src).cache()
    n = baskets.count()
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    out = _frequent(baskets, min_count)
    return out.select("items", F.size("items").cast("int").alias("size"), "tickets")


def item_pair_affinity(src: Sources, min_tickets: int = 5) -> DataFrame:
    """Item pairs on at least ``min_tickets`` tickets with support and both confidences."""
    lines = checkpointed(src["store_sales"].selectExpr("ss_ticket_number as ticket", "ss_item_sk as item").where("item is not null").distinct())
    n = lines.select("ticket").distinct().count()
    singles = lines.groupBy("item").agg(F.count(F.lit(1)).alias("t1")).where(F.col("t1") >= min_tickets)
    often = lines.join(singles.select("item"), "item")
    both = often.select("ticket", F.col("item").alias("item_a")).join(often.select("ticket", F.col("item").alias("item_b")), "ticket")
    pairs = both.where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("tickets")).where(F.col("tickets") >= min_tickets)
    a = singles.select(F.col("item").alias("item_a"), F.col("t1").alias("ta"))
    b = singles.select(F.col("item").alias("item_b"), F.col("t1").alias("tb"))
    out = pairs.join(a, "item_a").join(b, "item_b")
    return out.select(
        "item_a", "item_b", "tickets",
        (F.col("tickets") / F.lit(float(n))).alias("support"),
        (F.col("tickets") / F.col("ta")).cast("double").alias("confidence_ab"),
        (F.col("tickets") / F.col("tb")).cast("double").alias("confidence_ba"),
    )


def heavy_items(src: Sources, share: float = 0.005) -> DataFrame:
    """Items on at least ``share`` of store sales rows, with their row counts.

    Counting per item with partial aggregation is exact and costs one small
    shuffle (at most one row per item per task), cheaper than building and
    querying a sketch.
    """
    ss = src["store_sales"].select("ss_item_sk")
    total = ss.count()
    counts = ss.groupBy(F.col("ss_item_sk").alias("item_sk")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(total * share))


# --- product versions ------------------------------------------------------------------

def sales_by_valid_item_version(src: Sources) -> DataFrame:
    """Lines and revenue per recorded item and the version of its product that was valid on the sold date.

    Lines are summed per item and day before they meet the versions, so that
    the busiest product has no more than a row for each day and version.
    """
    lines = with_date(sales_lines(src, ["item_sk", "sold_date_sk", "ext_sales_price"]), src, "sold_date_sk")
    daily = lines.groupBy("item_sk", "date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("ext_sales_price", zero())).alias("revenue")
    )
    item = src["item"]
    products = item.select(F.col("i_item_sk").alias("item_sk"), F.col("i_item_id").alias("item_id"))
    versions = disjoint_periods(item, "i_item_id", "i_rec_start_date", "i_rec_end_date", "i_item_sk").select(
        F.col("i_item_id").alias("item_id"), F.col("i_rec_start_date").alias("valid_from"),
        F.col("i_item_sk").alias("valid_item_sk"),
    )
    valid = as_of(daily.join(products, "item_sk"), versions, "item_id", "date", "valid_from", "valid_item_sk")
    return valid.groupBy("item_sk", "valid_item_sk", "item_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(17,2)").alias("revenue")
    )
