"""Report jobs: each reads the raw tables under ``base`` and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import approx, customers, inventory, items, marts, models, recommendations, reports, restatement
from martlet.sources.tables import Sources


def _src(spark: SparkSession, base: str) -> Sources:
    return Sources(spark, base)


def daily_channel_sales(spark: SparkSession, base: str) -> DataFrame:
    """Rows and signed amount per transaction date and type over the uncapped ledger."""
    return reports.daily_channel_sales(marts.transactions(_src(spark, base), capped=False))


def store_net_sales_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales, returns and net sales per store and month."""
    return reports.store_net_sales_monthly(_src(spark, base))


def sales_by_state_month(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue, tickets and lines per store state and month."""
    return reports.sales_by_state_month(_src(spark, base))


def store_monthly_rank(spark: SparkSession, base: str) -> DataFrame:
    """Stores ranked by revenue within each month."""
    return reports.store_monthly_rank(_src(spark, base))


def weekday_sales_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue by day of week in seven columns."""
    return reports.weekday_sales_pivot(_src(spark, base))


def basket_stats_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Ticket counts, lines per ticket and ticket values per store."""
    return reports.basket_stats_by_store(_src(spark, base))


def sales_rollup_channel_year_month(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by channel, year and month with subtotals."""
    return reports.sales_rollup_channel_year_month(_src(spark, base))


def ship_lag_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Days from sale to shipment per channel and ship mode."""
    return reports.ship_lag_by_mode(_src(spark, base))


def returns_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Returns per channel and reason."""
    return reports.returns_by_reason(_src(spark, base))


def promotion_lift(spark: SparkSession, base: str) -> DataFrame:
    """Lines and revenue inside and outside each promotion's run dates."""
    return reports.promotion_lift(_src(spark, base))


def top_items_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-selling items of each category."""
    return reports.top_items_by_category(_src(spark, base))


def category_year_over_year(spark: SparkSession, base: str) -> DataFrame:
    """Category revenue per year against the previous year."""
    return reports.category_year_over_year(_src(spark, base))


def return_rate_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Quantity sold against quantity returned per item."""
    return reports.return_rate_by_item(_src(spark, base))


def sales_returns_matched(spark: SparkSession, base: str) -> DataFrame:
    """Return lines matched to the sale lines they reverse, with days to return."""
    return reports.sales_returns_matched(_src(spark, base))


def orphan_returns(spark: SparkSession, base: str) -> DataFrame:
    """Return lines with no sale line in their channel."""
    return reports.orphan_returns(_src(spark, base))


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and refunds per customer over all channels."""
    return customers.customer_lifetime_value(_src(spark, base))


def customer_rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary scores per buying customer."""
    return customers.customer_rfm_segments(_src(spark, base))


def customer_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Daily spend per customer with its running total."""
    return customers.customer_running_spend(_src(spark, base))


def customer_return_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Refunds against purchases per customer, flagging heavy returners."""
    return customers.customer_return_ratio(_src(spark, base))


def cross_channel_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers who buy in more than one channel."""
    return customers.cross_channel_customers(_src(spark, base))


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cohorts of first purchase and their later activity."""
    return customers.customer_cohort_retention(_src(spark, base))


def inventory_latest_on_hand(spark: SparkSession, base: str) -> DataFrame:
    """Latest known stock per item and warehouse."""
    return inventory.inventory_latest_on_hand(_src(spark, base))


def inventory_weekly_change(spark: SparkSession, base: str) -> DataFrame:
    """Change of every stock count from the previous one."""
    return inventory.inventory_weekly_change(_src(spark, base))


def stockout_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-stock counts per item."""
    return inventory.stockout_weeks(_src(spark, base))


def inventory_weeks_of_cover(spark: SparkSession, base: str) -> DataFrame:
    """Weeks the latest stock lasts at each warehouse."""
    return inventory.inventory_weeks_of_cover(_src(spark, base))


def item_current_version(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every product."""
    return items.item_current_version(_src(spark, base))


def item_pair_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Item pairs bought together on at least five tickets."""
    return items.item_pair_affinity(_src(spark, base))


def frequent_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Item sets on at least 0.1% of store tickets."""
    return items.frequent_itemsets(_src(spark, base))


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    """Items with at least half a percent of store sales lines."""
    return items.heavy_items(_src(spark, base))


def approx_daily_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    return approx.approx_daily_distinct_customers(_src(spark, base))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated revenue percentiles per channel."""
    return approx.approx_amount_quantiles(_src(spark, base))


def stratified_ledger_sample(spark: SparkSession, base: str) -> DataFrame:
    """About one percent of each transaction type of the uncapped ledger."""
    return approx.stratified_sample(marts.transactions(_src(spark, base), capped=False))


def customer_segments_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Five behaviour segments of buying customers."""
    return models.customer_segments_kmeans(_src(spark, base))


def customer_churn_score(spark: SparkSession, base: str) -> DataFrame:
    """Learned chance per customer of no longer buying."""
    return models.customer_churn_score(_src(spark, base))


def return_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    """Learned chance per sale line of being returned."""
    return models.return_propensity_model(_src(spark, base))


def weekly_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Unit demand per item for the next four weeks."""
    return models.weekly_demand_forecast(_src(spark, base))


def item_recommendations(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """``n`` items for each buying customer that they have not bought yet."""
    return recommendations.item_recommendations(_src(spark, base), n)


def sales_by_valid_item_version(spark: SparkSession, base: str) -> DataFrame:
    """Sales per recorded item and the product version that was valid on the sold date."""
    return items.sales_by_valid_item_version(_src(spark, base))


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Changes between stock counts that shipments and returns do not explain."""
    return inventory.stock_reconciliation(_src(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """A profile of every customer."""
    return customers.customer_360(_src(spark, base))


def outlet_profit_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales, returns and profit per outlet, channel and overall."""
    return reports.outlet_profit_report(_src(spark, base))


def returns_reason_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of each return reason per channel and month."""
    return reports.returns_reason_mix(_src(spark, base))


def ledger_net_by_item_month(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per item and month from line totals."""
    return reports.ledger_net_by_item_month(_src(spark, base))


def daily_stock_levels(spark: SparkSession, base: str) -> DataFrame:
    """Stock on hand per item, warehouse and day, carried forward from the weekly counts."""
    return inventory.daily_stock_levels(_src(spark, base))


def rolling_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers of the last 1, 7 and 28 days, for every day, by channel and over all."""
    return customers.rolling_active_customers(_src(spark, base))


def linked_customers(spark: SparkSession, base: str) -> DataFrame:
    """Groups of customers who order for each other."""
    return customers.linked_customers(_src(spark, base))


def revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of each month as it stood at the end of every later month with loads."""
    return restatement.revenue_restatement(_src(spark, base))
