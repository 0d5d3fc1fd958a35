"""Approximate answers that trade exactness for one cheap pass, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans.channels import sales_lines
from martlet.plans.reports import with_date
from martlet.sources.tables import Sources

TRANSACTION_TYPES = ("store_sale", "catalog_sale", "web_sale", "store_return", "catalog_return", "web_return")


def approx_daily_distinct_customers(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per sold date over all channels (HyperLogLog++ sketch per date)."""
    lines = with_date(sales_lines(src, ["buyer_sk", "sold_date_sk"]), src, "sold_date_sk").where(
        F.col("buyer_sk").isNotNull()
    )
    return lines.groupBy(F.col("date").alias("sold_date")).agg(
        F.approx_count_distinct("buyer_sk", rsd).cast("long").alias("customers")
    )


def approx_amount_quantiles(src: Sources, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per channel (rank error 1 / accuracy)."""
    lines = sales_lines(src, ["ext_sales_price"]).where(F.col("ext_sales_price").isNotNull())
    q = lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.col("ext_sales_price").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("channel", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def stratified_sample(ledger: DataFrame, fraction: float = 0.01, seed: int = 7,
                      strata: tuple[str, ...] = TRANSACTION_TYPES) -> DataFrame:
    """About ``fraction`` of each transaction type's rows.

    A hash of the seed and the whole row decides, so that the same rows give the
    same sample however they are partitioned. Equal rows stay or go together.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *ledger.columns), F.lit(1 << 30)) < int(fraction * (1 << 30))
    return ledger.where(F.col("transaction_type").isin(*strata) & drawn)
