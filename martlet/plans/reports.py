"""Sales and returns reports of the mart.

Every report counts raw rows as delivered (repeats are not removed) unless it
says otherwise, reads only the columns it needs, looks dates up in the
calendar dimension, and aggregates with partial (map-side) aggregation so a
hot key such as the shared walk-in customer never gathers its rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.plans.channels import known_dates, returns_lines, sales_lines
from martlet.sources.tables import Sources


def zero() -> F.Column:
    """A decimal(7,2) zero, the type of raw money columns."""
    return F.lit(0).cast("decimal(7,2)")


def _month(c: str = "date") -> F.Column:
    return F.trunc(F.col(c), "month")


def with_date(df: DataFrame, src: Sources, key: str, name: str = "date", keep_unknown: bool = False) -> DataFrame:
    """Add the calendar date of date key ``key``; rows with a null or unknown key are dropped unless kept."""
    dates = known_dates(src).withColumnRenamed("date", name)
    joined = df.join(dates, df[key] == dates["date_sk"], "left" if keep_unknown else "inner")
    return joined.drop("date_sk")


# --- ledger-based ------------------------------------------------------------------

def daily_channel_sales(ledger: DataFrame) -> DataFrame:
    """Rows and signed amount per transaction date and type (a null date is its own group)."""
    return ledger.groupBy("transaction_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("amount"),
    )


# --- store reports ---------------------------------------------------------------------

def store_net_sales_monthly(src: Sources) -> DataFrame:
    """Gross sales, returns and net sales per store and calendar month."""
    sales = with_date(
        src["store_sales"].select("ss_store_sk", "ss_sold_date_sk", "ss_ext_sales_price")
        .where(F.col("ss_store_sk").isNotNull()),
        src, "ss_sold_date_sk",
    ).select(
        F.col("ss_store_sk").alias("store_sk"), _month().alias("month"),
        F.col("ss_ext_sales_price").alias("gross"), F.lit(None).cast("decimal(7,2)").alias("ret"),
    )
    rets = with_date(
        src["store_returns"].select("sr_store_sk", "sr_returned_date_sk", "sr_return_amt")
        .where(F.col("sr_store_sk").isNotNull()),
        src, "sr_returned_date_sk",
    ).select(
        F.col("sr_store_sk").alias("store_sk"), _month().alias("month"),
        F.lit(None).cast("decimal(7,2)").alias("gross"), F.col("sr_return_amt").alias("ret"),
    )
    g = sales.unionAll(rets).groupBy("store_sk", "month").agg(
        F.coalesce(F.sum("gross"), F.lit(0).cast("decimal(17,2)")).alias("gross_sales"),
        F.coalesce(F.sum("ret"), F.lit(0).cast("decimal(17,2)")).alias("returns"),
    )
    return g.withColumn("net_sales", F.col("gross_sales") - F.col("returns"))


def sales_by_state_month(src: Sources) -> DataFrame:
    """Store revenue, distinct tickets and lines per store state (trimmed, upper case) and month."""
    ss = with_date(
        src["store_sales"].select("ss_store_sk", "ss_sold_date_sk", "ss_ticket_number", "ss_ext_sales_price"),
        src, "ss_sold_date_sk",
    )
    stores = src["stores"].select(F.col("store_sk").alias("__store_sk"), F.upper(F.trim("state")).alias("state"))
    joined = ss.join(stores, ss["ss_store_sk"] == stores["__store_sk"], "left")
    return joined.groupBy("state", _month().alias("month")).agg(
        F.sum("ss_ext_sales_price").alias("revenue"),
        F.countDistinct("ss_ticket_number").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
    )


def store_monthly_rank(src: Sources) -> DataFrame:
    """Store revenue per month with its dense rank within the month (1 = top)."""
    ss = with_date(
        src["store_sales"].select("ss_store_sk", "ss_sold_date_sk", "ss_ext_sales_price")
        .where(F.col("ss_store_sk").isNotNull()),
        src, "ss_sold_date_sk",
    )
    monthly = ss.groupBy(_month().alias("month"), F.col("ss_store_sk").alias("store_sk")).agg(
        F.sum(F.coalesce("ss_ext_sales_price", zero())).alias("revenue")
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return monthly.withColumn("rank", F.dense_rank().over(w).cast("int"))


WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def weekday_sales_pivot(src: Sources) -> DataFrame:
    """Store revenue by day of week (0 = Sunday) as seven columns, zero on days without sales."""
    dow = src["date_dim"].select(F.col("d_date_sk").alias("__sk"), F.col("d_dow").alias("dow"))
    ss = src["store_sales"].select("ss_store_sk", "ss_sold_date_sk", "ss_ext_sales_price").where(
        F.col("ss_store_sk").isNotNull()
    )
    joined = ss.join(F.broadcast(dow), ss["ss_sold_date_sk"] == F.col("__sk"), "inner")
    pivoted = (
        joined.groupBy(F.col("ss_store_sk").alias("store_sk"))
        .pivot("dow", list(range(7)))
        .agg(F.sum(F.coalesce("ss_ext_sales_price", zero())))
    )
    none = F.lit(0).cast("decimal(17,2)")
    return pivoted.select("store_sk", *[F.coalesce(F.col(str(i)), none).alias(d) for i, d in enumerate(WEEKDAYS)])


def basket_stats_by_store(src: Sources) -> DataFrame:
    """Tickets, mean lines per ticket, mean and largest ticket value per store."""
    ss = src["store_sales"].select("ss_store_sk", "ss_ticket_number", "ss_ext_sales_price").where(
        F.col("ss_store_sk").isNotNull()
    )
    tickets = ss.groupBy("ss_store_sk", "ss_ticket_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("ss_ext_sales_price", zero())).alias("value")
    )
    return tickets.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("lines").cast("double").alias("avg_lines"),
        F.avg("value").cast("double").alias("avg_value"),
        F.max("value").alias("max_value"),
    )


# --- channel reports -------------------------------------------------------------------

def sales_rollup_channel_year_month(src: Sources) -> DataFrame:
    """Revenue and lines by channel, year and month with channel-year, channel and grand totals."""
    lines = with_date(sales_lines(src, ["sold_date_sk", "ext_sales_price"]), src, "sold_date_sk")
    dated = lines.select(
        "channel", F.year("date").alias("year"), F.month("date").alias("month"), "ext_sales_price"
    )
    rolled = dated.rollup("channel", "year", "month").agg(
        F.sum(F.coalesce("ext_sales_price", zero())).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 3).when(F.col("__gid") == 1, 2).when(F.col("__gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "channel", "year", "month",
        F.coalesce("revenue", F.lit(0).cast("decimal(17,2)")).alias("revenue"), "lines",
    )


def ship_lag_by_mode(src: Sources) -> DataFrame:
    """Days from sale to shipment per channel and ship mode for catalog and web orders."""
    lines = sales_lines(src, ["sold_date_sk", "ship_date_sk", "ship_mode_sk"], channels=("catalog", "web"))
    lagged = lines.where(
        F.col("ship_date_sk").isNotNull() & F.col("sold_date_sk").isNotNull() & (F.col("sold_date_sk") > 0)
    ).withColumn("lag", F.col("ship_date_sk") - F.col("sold_date_sk"))
    return lagged.groupBy("channel", "ship_mode_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("lag").cast("double").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > 30, 1)).alias("late_lines"),
    )


def returns_by_reason(src: Sources) -> DataFrame:
    """Return lines, quantity, amount and net loss per channel and reason (null reasons grouped)."""
    r = returns_lines(src, ["reason_sk", "return_quantity", "amount", "net_loss"])
    return r.groupBy("channel", "reason_sk").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("return_quantity").cast("long").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.sum("net_loss").alias("net_loss"),
    )


def promotion_lift(src: Sources) -> DataFrame:
    """Lines and revenue carried by each promotion inside its run dates, and lines outside."""
    promo = src["promotion"].select(
        F.col("p_promo_sk").alias("promo_key"), F.col("p_start_date_sk").alias("p_start"),
        F.col("p_end_date_sk").alias("p_end"),
    )
    # The promotion list has a fixed size set by the business, not by sales volume.
    bounds = F.broadcast(promo.dropDuplicates(["promo_key"]))
    lines = sales_lines(src, ["promo_sk", "sold_date_sk", "ext_sales_price"]).where(F.col("promo_sk").isNotNull())
    joined = lines.join(bounds, lines["promo_sk"] == bounds["promo_key"], "inner")
    inside = (
        F.col("p_start").isNotNull() & F.col("p_end").isNotNull() & F.col("sold_date_sk").isNotNull()
        & (F.col("sold_date_sk") >= F.col("p_start")) & (F.col("sold_date_sk") <= F.col("p_end"))
    )
    per_promo = joined.groupBy("promo_sk").agg(
        F.count(F.when(inside, 1)).alias("lines_inside"),
        F.sum(F.when(inside, F.col("ext_sales_price"))).alias("revenue_inside"),
        F.count(F.when(~inside, 1)).alias("lines_outside"),
    )
    out = promo.select("promo_key").join(per_promo, promo["promo_key"] == per_promo["promo_sk"], "left")
    return out.select(
        F.col("promo_key").alias("promo_sk"),
        F.coalesce("lines_inside", F.lit(0)).cast("long").alias("lines_inside"),
        F.coalesce("revenue_inside", F.lit(0).cast("decimal(17,2)")).alias("revenue_inside"),
        F.coalesce("lines_outside", F.lit(0)).cast("long").alias("lines_outside"),
    )


# --- items ---------------------------------------------------------------------------------

def item_category(src: Sources) -> DataFrame:
    """(item_sk, category) with the category trimmed and lower-cased; null categories left out."""
    return src["item"].select(
        F.col("i_item_sk").alias("item_key"), F.lower(F.trim("i_category")).alias("category")
    ).where(F.col("category").isNotNull())


def top_items_by_category(src: Sources, top: int = 10) -> DataFrame:
    """The ``top`` items by revenue in each category (ties: smaller item key first)."""
    revenue = sales_lines(src, ["item_sk", "ext_sales_price"]).groupBy("item_sk").agg(
        F.sum("ext_sales_price").alias("revenue")
    )
    cats = item_category(src)
    joined = revenue.join(cats, revenue["item_sk"] == cats["item_key"], "inner")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"), F.asc("item_sk"))
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("category", "rank", "item_sk", "revenue")


def category_year_over_year(src: Sources) -> DataFrame:
    """Yearly revenue per category next to the previous year's, with growth."""
    lines = with_date(sales_lines(src, ["item_sk", "sold_date_sk", "ext_sales_price"]), src, "sold_date_sk")
    # Lines are summed per item and year before they meet the items.
    per_item = lines.groupBy("item_sk", F.year("date").alias("year")).agg(
        F.sum(F.coalesce("ext_sales_price", zero())).alias("revenue")
    )
    cats = item_category(src)
    joined = per_item.join(cats, per_item["item_sk"] == cats["item_key"], "inner")
    yearly = joined.groupBy("category", "year").agg(F.sum("revenue").cast("decimal(17,2)").alias("revenue"))
    prior = yearly.select(
        F.col("category").alias("p_category"), (F.col("year") + 1).alias("p_year"),
        F.col("revenue").alias("prior_revenue"),
    )
    out = yearly.join(
        prior, (yearly["category"] == prior["p_category"]) & (yearly["year"] == prior["p_year"]), "left"
    )
    growth = F.when(
        F.col("prior_revenue").isNull() | (F.col("prior_revenue") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1.0)
    return out.select("category", F.col("year").cast("int").alias("year"), "revenue", "prior_revenue",
                      growth.alias("growth"))


def return_rate_by_item(src: Sources) -> DataFrame:
    """Quantity sold against quantity returned per item over all channels."""
    sold = sales_lines(src, ["item_sk", "quantity"]).select(
        "item_sk", F.col("quantity").cast("long").alias("sold"), F.lit(None).cast("long").alias("returned")
    )
    back = returns_lines(src, ["item_sk", "return_quantity"]).select(
        "item_sk", F.lit(None).cast("long").alias("sold"), F.col("return_quantity").cast("long").alias("returned")
    )
    g = sold.unionAll(back).groupBy("item_sk").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold_qty"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returned_qty"),
    )
    return g.withColumn(
        "return_rate",
        F.when(F.col("sold_qty") == 0, F.lit(None).cast("double")).otherwise(
            F.col("returned_qty").cast("double") / F.col("sold_qty").cast("double")
        ),
    )


# --- returns against sales -------------------------------------------------------------------

def _sold_lines(src: Sources, returned: DataFrame) -> DataFrame:
    """One row per channel, item and number sold that ``returned`` names: largest quantity, earliest known sold date.

    Few lines come back, so the others are dropped before any grouping.
    """
    key = ["channel", "item_sk", "number"]
    sold = sales_lines(src, ["item_sk", "number", "quantity", "sold_date_sk"])
    return sold.join(returned.select(key).distinct(), key, "left_semi").groupBy(*key).agg(F.max("quantity").alias("sold_quantity"), F.min("sold_date_sk").alias("sold_date_sk"))


def sales_returns_matched(src: Sources) -> DataFrame:
    """Each return row with the sale line it reverses (same channel, item and number).

    Sales are reduced to one row per line before the join, so repeated sales
    never multiply a return.
    """
    r = returns_lines(src, ["item_sk", "number", "return_quantity", "return_date_sk"])
    joined = r.join(_sold_lines(src, r), ["channel", "item_sk", "number"], "inner")
    valid = (
        F.col("return_date_sk").isNotNull() & F.col("sold_date_sk").isNotNull()
        & (F.col("return_date_sk") >= 0) & (F.col("sold_date_sk") >= 0)
    )
    return joined.select(
        "channel", "item_sk", "number", "return_quantity", "sold_quantity", "sold_date_sk", "return_date_sk",
        F.when(valid, F.col("return_date_sk") - F.col("sold_date_sk")).alias("days_to_return"),
    )


def orphan_returns(src: Sources) -> DataFrame:
    """Return rows that match no sale line of their channel."""
    r = returns_lines(src, ["item_sk", "number", "return_date_sk", "amount", "loaded_at"])
    sold = sales_lines(src, ["item_sk", "number"]).dropDuplicates()
    return r.join(sold, ["channel", "item_sk", "number"], "left_anti").select(
        "channel", "item_sk", "number", "return_date_sk", "amount", "loaded_at"
    )


# --- outlets, reasons and net revenue --------------------------------------------------------

def outlet_profit_report(src: Sources) -> DataFrame:
    """Sales, returns and profit per outlet (store, catalog page, web site), per channel and overall.

    Rows are summed per outlet key first; pages and sites are looked up on
    those sums. A web return belongs to the site that sold its line.
    """
    money = ["sales", "returns", "profit"]
    sold = sales_lines(src, ["outlet_sk", "ext_sales_price", "net_profit"]).select(
        "channel", "outlet_sk", F.col("ext_sales_price").alias("sales"), zero().alias("returns"),
        F.col("net_profit").alias("profit"),
    )
    back = returns_lines(src, ["item_sk", "number", "outlet_sk", "amount", "net_loss"])
    web = back.where("channel = 'web'").drop("outlet_sk")
    # Only the few sold lines that came back are grouped.
    sites = src["web_sales"].where("ws_web_site_sk is not null").select(
        F.col("ws_item_sk").alias("item_sk"), F.col("ws_order_number").alias("number"), "ws_web_site_sk"
    ).join(web.select("item_sk", "number").distinct(), ["item_sk", "number"], "left_semi").groupBy("item_sk", "number").agg(
        F.min("ws_web_site_sk").alias("outlet_sk"))
    back = back.where("channel != 'web'").unionByName(web.join(sites, ["item_sk", "number"], "left"))
    back = back.select("channel", "outlet_sk", zero().alias("sales"), F.col("amount").alias("returns"),
                       (-F.col("net_loss")).alias("profit"))
    keyed = sold.unionAll(back).groupBy("channel", "outlet_sk").agg(*[F.sum(F.coalesce(c, zero())).alias(c) for c in money])
    names = src["catalog_page"].select(
        F.lit("catalog").alias("channel"), F.col("cp_catalog_page_sk").alias("outlet_sk"),
        F.col("cp_catalog_page_id").alias("name"),
    ).unionAll(src["web_site"].select(F.lit("web"), "web_site_sk", "web_site_id"))
    outlet = F.when(F.col("channel") == "store", F.col("outlet_sk").cast("string")).otherwise(F.col("name"))
    named = keyed.join(names, ["channel", "outlet_sk"], "left").withColumn("outlet", outlet)
    rolled = named.rollup("channel", "outlet").agg(F.grouping_id().alias("__gid"), *[F.sum(c).alias(c) for c in money])
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0)
    return rolled.select(level.alias("level"), "channel", "outlet", F.col("sales").cast("decimal(17,2)").alias("sales"),
                         F.col("returns").cast("decimal(17,2)").alias("returns"),
                         F.col("profit").cast("decimal(18,2)").alias("profit"))


def returns_reason_mix(src: Sources) -> DataFrame:
    """Each return reason's share of the return amount per month and channel."""
    lines = with_date(returns_lines(src, ["reason_sk", "return_date_sk", "amount"]), src, "return_date_sk")
    mix = lines.groupBy(_month().alias("month"), "channel", "reason_sk").agg(
        F.count(F.lit(1)).alias("returns"), F.sum(F.coalesce("amount", zero())).alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("month", "channel"))
    reasons = src["reason"].select(F.col("r_reason_sk").alias("reason_sk"), F.col("r_reason_desc").alias("reason_desc"))
    shared = mix.withColumn("share", F.when(total != 0, F.col("amount").cast("double") / total.cast("double")))
    return shared.join(reasons, "reason_sk", "left").select(
        "month", "channel", "reason_sk", "reason_desc", "returns", F.col("amount").cast("decimal(17,2)").alias("amount"), "share")


def ledger_net_by_item_month(src: Sources) -> DataFrame:
    """Gross sales, refunds and net revenue per item and month (a null or unknown date is a null month)."""
    sold = sales_lines(src, ["item_sk", "sold_date_sk", "ext_sales_price"]).select(
        "item_sk", F.col("sold_date_sk").alias("date_key"), F.col("ext_sales_price").alias("gross"), zero().alias("refunded"))
    back = returns_lines(src, ["item_sk", "return_date_sk", "amount"]).select(
        "item_sk", F.col("return_date_sk").alias("date_key"), zero().alias("gross"), F.col("amount").alias("refunded"))
    lines = with_date(sold.unionAll(back), src, "date_key", keep_unknown=True)
    sums = lines.groupBy("item_sk", _month().alias("month")).agg(
        *[F.sum(F.coalesce(c, zero())).cast("decimal(17,2)").alias(c) for c in ("gross", "refunded")])
    return sums.withColumn("net", F.col("gross") - F.col("refunded"))


# --- ledger against its sources -----------------------------------------------------------------

def ledger_reconciliation(src: Sources, ledger: DataFrame) -> DataFrame:
    """Rows and amounts per transaction type and date, in the raw facts and in ``ledger``.

    Both sides are summed on their own and stacked, so a date or type that only
    one of them has appears as well, and null dates need no join.
    """
    sold = sales_lines(src, ["sold_date_sk", "sales_price"]).select(
        F.concat("channel", F.lit("_sale")).alias("transaction_type"), F.col("sold_date_sk").alias("date_key"),
        F.col("sales_price").alias("amount"))
    back = returns_lines(src, ["return_date_sk", "amount"]).select(
        F.concat("channel", F.lit("_return")), "return_date_sk", -F.col("amount"))
    dated = with_date(sold.unionAll(back), src, "date_key", "transaction_date", keep_unknown=True)
    sides = None
    for side, rows, amount in (("source", dated, "amount"), ("ledger", ledger, "transaction_amount")):
        sums = rows.groupBy("transaction_type", "transaction_date").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(amount).alias(f"{side}_amount"))
        sides = sums if sides is None else sides.unionByName(sums, allowMissingColumns=True)
    total = lambda c, t: F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)
    both = sides.groupBy("transaction_type", "transaction_date").agg(
        total("source_rows", "bigint"), total("ledger_rows", "bigint"), total("source_amount", "decimal(17,2)"),
        total("ledger_amount", "decimal(17,2)"))
    agree = (F.col("source_rows") == F.col("ledger_rows")) & (F.col("source_amount") == F.col("ledger_amount"))
    return both.withColumn("status", F.when(agree, "ok").otherwise("differs"))
