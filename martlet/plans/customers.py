"""Customer analytics across the three channels.

A buyer is the store customer of a store sale or the billed customer of a
catalog or web sale (never the shipped-to one). A refund goes to the store
customer of a store return or the refunded customer of a catalog or web
return. The shared walk-in account is treated like any other customer; all
per-customer work is aggregated with partial aggregation, so its large share of
rows never collects in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.components import components
from martlet.operators.ranking import add_positions, ntile_score
from martlet.plans.channels import CHANNELS, returns_lines, sales_lines
from martlet.plans.reports import item_category, with_date, zero
from martlet.sources.store import checkpointed
from martlet.sources.tables import Sources

RFM_AS_OF = dt.date(2024, 1, 1)
D17 = "decimal(17,2)"

#: The account that all customers without one of their own share.
WALK_IN = 1

#: Numbers of days over which active customers are counted.
ACTIVE_DAYS = (1, 7, 28)


def _buyer_sales(src: Sources, columns: list[str]) -> DataFrame:
    return sales_lines(src, ["buyer_sk", *columns]).where(F.col("buyer_sk").isNotNull()).withColumnRenamed(
        "buyer_sk", "customer_sk"
    )


def customer_lifetime_value(src: Sources) -> DataFrame:
    """Orders, lines, gross, refunded, net, first and last purchase per customer."""
    sales = with_date(_buyer_sales(src, ["number", "ext_sales_price", "sold_date_sk"]), src, "sold_date_sk",
                      keep_unknown=True)
    s = sales.select(
        "customer_sk", F.struct("channel", "number").alias("order_key"), F.lit(1).alias("is_line"),
        F.col("ext_sales_price").alias("gross"), F.lit(None).cast("decimal(7,2)").alias("refund"), "date",
    )
    r = returns_lines(src, ["refunded_customer_sk", "amount"]).where(F.col("refunded_customer_sk").isNotNull())
    rr = r.select(
        F.col("refunded_customer_sk").alias("customer_sk"),
        F.lit(None).cast("struct<channel:string,number:bigint>").alias("order_key"), F.lit(0).alias("is_line"),
        F.lit(None).cast("decimal(7,2)").alias("gross"), F.col("amount").alias("refund"),
        F.lit(None).cast("date").alias("date"),
    )
    g = s.unionAll(rr).groupBy("customer_sk").agg(
        F.countDistinct("order_key").alias("orders"),
        F.sum("is_line").cast("long").alias("lines"),
        F.coalesce(F.sum("gross"), F.lit(0).cast(D17)).alias("gross"),
        F.coalesce(F.sum("refund"), F.lit(0).cast(D17)).alias("refunded"),
        F.min("date").alias("first_purchase"),
        F.max("date").alias("last_purchase"),
    )
    return g.select("customer_sk", "orders", "lines", "gross", "refunded",
                    (F.col("gross") - F.col("refunded")).alias("net"), "first_purchase", "last_purchase")


def customer_rfm(src: Sources, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency (days), frequency (distinct orders) and monetary value per buying customer."""
    sales = with_date(_buyer_sales(src, ["number", "ext_sales_price", "sold_date_sk"]), src, "sold_date_sk")
    return sales.groupBy("customer_sk").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("int").alias("recency_days"),
        F.countDistinct("channel", "number").alias("frequency"),
        F.sum(F.coalesce("ext_sales_price", zero())).alias("monetary"),
    )


def customer_rfm_segments(src: Sources, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """RFM measures with 1-5 scores (5 best) from each customer's position in the order.

    Recency orders descending, frequency and monetary ascending, ties by
    customer key; a customer at position i of n scores 1 + floor(5 (i-1) / n).
    Positions come from a range-partitioned ranking, not a single-task window.
    """
    # Six passes read the measures; a reliable checkpoint cuts the lineage once.
    rfm = checkpointed(customer_rfm(src, as_of))
    n = rfm.count()
    scored = rfm
    for measure, desc, score in (("recency_days", True, "r_score"), ("frequency", False, "f_score"),
                                 ("monetary", False, "m_score")):
        order = [F.col(measure).desc() if desc else F.col(measure).asc(), F.col("customer_sk").asc()]
        scored = add_positions(scored, order, "__pos").withColumn(score, ntile_score(F.col("__pos"), n)).drop("__pos")
    return scored.select("customer_sk", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def customer_running_spend(src: Sources) -> DataFrame:
    """Spend per customer and purchase day with the running total to that day."""
    sales = with_date(_buyer_sales(src, ["ext_sales_price", "sold_date_sk"]), src, "sold_date_sk")
    daily = sales.groupBy("customer_sk", F.col("date").alias("sold_date")).agg(
        F.sum(F.coalesce("ext_sales_price", zero())).alias("day_amount")
    )
    # After the daily roll-up a customer has at most one row per calendar day.
    w = Window.partitionBy("customer_sk").orderBy("sold_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_amount", F.sum("day_amount").over(w))


def customer_return_ratio(src: Sources, heavy_above: float = 0.5) -> DataFrame:
    """Refunds against purchases per customer with purchases above zero; flags heavy returners."""
    bought = _buyer_sales(src, ["ext_sales_price"]).select(
        "customer_sk", F.col("ext_sales_price").alias("p"), F.lit(None).cast("decimal(7,2)").alias("r")
    )
    back = returns_lines(src, ["refunded_customer_sk", "amount"]).where(
        F.col("refunded_customer_sk").isNotNull()
    ).select(F.col("refunded_customer_sk").alias("customer_sk"), F.lit(None).cast("decimal(7,2)").alias("p"),
             F.col("amount").alias("r"))
    g = bought.unionAll(back).groupBy("customer_sk").agg(
        F.coalesce(F.sum("p"), F.lit(0).cast(D17)).alias("purchases"),
        F.coalesce(F.sum("r"), F.lit(0).cast(D17)).alias("refunds"),
    ).where(F.col("purchases") > 0)
    ratio = F.col("refunds").cast("double") / F.col("purchases").cast("double")
    return g.select("customer_sk", "purchases", "refunds", ratio.alias("ratio"), (ratio > heavy_above).alias("heavy"))


def cross_channel_customers(src: Sources) -> DataFrame:
    """Customers buying in at least two channels, with their lines per channel."""
    lines = _buyer_sales(src, [])
    g = lines.groupBy("customer_sk").agg(
        F.count(F.when(F.col("channel") == "store", 1)).alias("store_lines"),
        F.count(F.when(F.col("channel") == "catalog", 1)).alias("catalog_lines"),
        F.count(F.when(F.col("channel") == "web", 1)).alias("web_lines"),
    )
    channels = sum((F.col(c) > 0).cast("int") for c in ("store_lines", "catalog_lines", "web_lines"))
    return g.withColumn("channels", channels.cast("int")).where(F.col("channels") >= 2).select(
        "customer_sk", "channels", "store_lines", "catalog_lines", "web_lines"
    )


def customer_cohort_retention(src: Sources) -> DataFrame:
    """Customers per first-purchase month and how many buy in each later month."""
    sales = with_date(_buyer_sales(src, ["sold_date_sk"]), src, "sold_date_sk")
    active = sales.select("customer_sk", F.trunc("date", "month").alias("month")).distinct()
    first = active.groupBy("customer_sk").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = active.join(first, "customer_sk").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return per_month.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_customers",
                                                        "cohort_size")


# --- profile ---------------------------------------------------------------------------

def _most_frequent(counted: DataFrame, value: str, ties: str, name: str) -> DataFrame:
    """Per buyer the ``value`` with the largest ``n``; of equal ones that with the smallest ``ties``.

    Counts are made per buyer and value first, so a buyer with very many lines
    reaches this step with one row for each value.
    """
    best = counted.groupBy("buyer_sk").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(ties).alias("t"),
                                                          F.col(value).alias("v"))).alias("best"))
    return best.select("buyer_sk", F.col("best.v").alias(name))


def customer_360(src: Sources) -> DataFrame:
    """Every customer: names, the channel, store and category they mostly buy in, spend and last purchase."""
    columns = src["customers"].columns
    people = src["customers"].groupBy("customer_sk").agg(F.min(F.struct(*columns)).alias("c")).select("c.*")

    rank = F.when(F.col("channel") == "store", 0).when(F.col("channel") == "catalog", 1).otherwise(2)
    lines = with_date(sales_lines(src, ["buyer_sk", "sold_date_sk", "ext_sales_price"]).where("buyer_sk is not null"), src, "sold_date_sk",
                      keep_unknown=True)
    by_channel = lines.groupBy("buyer_sk", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("last"),
        F.sum("ext_sales_price").alias("spend"),
    ).withColumn("rank", rank)
    totals = by_channel.groupBy("buyer_sk").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "rank", "channel")).getField("channel").alias("main_channel"),
        F.max("last").alias("last_purchase"), F.sum("spend").alias("spend"),
    )

    tickets = src["store_sales"].where("ss_customer_sk is not null and ss_store_sk is not null").select(
        F.col("ss_customer_sk").alias("buyer_sk"), F.col("ss_store_sk").alias("store_sk"), "ss_ticket_number"
    ).distinct()
    home = _most_frequent(tickets.groupBy("buyer_sk", "store_sk").agg(F.count(F.lit(1)).alias("n")), "store_sk",
                          "store_sk", "home_store_sk")
    stores = src["stores"].select(F.col("store_sk").alias("home_store_sk"), F.col("store_name").alias("home_store_name"))

    # Lines are counted per item before the items' categories are looked up.
    per_item = sales_lines(src, ["buyer_sk", "item_sk"]).where("buyer_sk is not null").groupBy("buyer_sk", "item_sk").agg(F.count(F.lit(1)).alias("n"))
    in_category = per_item.join(item_category(src), F.col("item_sk") == F.col("item_key"))
    favourite = _most_frequent(in_category.groupBy("buyer_sk", "category").agg(F.sum("n").alias("n")), "category",
                               "category", "favourite_category")

    facts = totals.join(home, "buyer_sk", "left").join(favourite, "buyer_sk", "left").join(stores, "home_store_sk", "left")
    return people.join(facts, F.col("customer_sk") == F.col("buyer_sk"), "left").select(
        *columns, "main_channel", "home_store_sk", "home_store_name", "favourite_category", "last_purchase",
        F.coalesce("spend", F.lit(0)).cast("decimal(17,2)").alias("spend"),
    )


# --- activity over time ---------------------------------------------------------------

def rolling_active_customers(src: Sources) -> DataFrame:
    """Distinct buyers of the last 1, 7 and 28 days, for every day from the first to the last purchase, by channel and over all.

    A purchase makes its customer active for so many days, or until the next
    purchase takes over. Counting where these spells begin and end gives exact
    numbers from one row per customer and day of purchase, however long the spell.
    """
    names = [f"active_{n}" for n in ACTIVE_DAYS]
    bought = with_date(_buyer_sales(src, ["sold_date_sk"]), src, "sold_date_sk", "day")
    days = bought.select(F.explode(F.array("channel", F.lit("all"))).alias("channel"), "customer_sk", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("channel", "customer_sk").orderBy("day"))
    begin = F.struct("day", F.lit(1).alias("purchases"), *[F.lit(1).alias(c) for c in names])
    ends = [
        F.struct(F.least(F.date_add("day", n), "following").alias("day"), F.lit(0).alias("purchases"),
                 *[F.lit(-1 if m == n else 0).alias(f"active_{m}") for m in ACTIVE_DAYS])
        for n in ACTIVE_DAYS
    ]
    changes = days.withColumn("following", following).select("channel", F.explode(F.array(begin, *ends)).alias("c"))
    # One row per channel and day at most, so what follows is small.
    per_day = checkpointed(changes.select("channel", "c.*").groupBy("channel", "day").agg(*[F.sum(c).alias(c) for c in ("purchases", *names)]))
    span = per_day.where("purchases > 0").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    channels = F.array(*[F.lit(c) for c in (*CHANNELS, "all")])
    calendar = span.select(F.explode("days").alias("day")).select(F.explode(channels).alias("channel"), "day")
    so_far = Window.partitionBy("channel").orderBy("day")
    listed = calendar.withColumn("listed", F.lit(True)).join(per_day, ["channel", "day"], "full")
    return listed.select("channel", "day", "listed", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in names]).where("listed").drop("listed")


# --- customers who order for each other -------------------------------------------------

def linked_customers(src: Sources) -> DataFrame:
    """Groups of customers joined by orders that one pays for and another receives, directly or through others.

    The shared walk-in account joins nobody. Groups may be of any size: they
    are found by joins that never gather the links of one customer or group.
    """
    orders = sales_lines(src, ["buyer_sk", "ship_customer_sk"], channels=("catalog", "web"))
    known = orders.where(f"buyer_sk <> ship_customer_sk and {WALK_IN} not in (buyer_sk, ship_customer_sk)")
    links = checkpointed(known.select(F.least("buyer_sk", "ship_customer_sk").alias("a"), F.greatest("buyer_sk", "ship_customer_sk").alias("b")).distinct())
    direct = links.select(F.explode(F.array("a", "b")).alias("customer_sk")).groupBy("customer_sk").agg(F.count(F.lit(1)).alias("direct_links"))
    groups = components(links).select(F.col("node").alias("customer_sk"), F.col("component").alias("group_id"))
    # A group's smallest customer is not among its other members.
    members = groups.unionAll(groups.select("group_id", "group_id").distinct())
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").join(direct, "customer_sk").select("customer_sk", "group_id", "group_size", "direct_links")
