"""Model and report plans built from the operators."""

from importlib import resources

# Queries whose result DuckDB can state exactly over the raw tables (registered
# as views under their table names); each has a ``<name>.sql`` file here.
REFERENCE_SQL = (
    "transactions_uncapped", "daily_channel_sales", "store_net_sales_monthly", "sales_by_state_month",
    "store_monthly_rank", "returns_by_reason", "return_rate_by_item", "cross_channel_customers", "orphan_returns",
    "stockout_weeks", "inventory_latest_on_hand", "basket_stats_by_store", "ship_lag_by_mode",
    "duplicate_delivery_report", "item_current_version", "promotion_lift", "weekday_sales_pivot",
    "sales_by_valid_item_version", "stock_reconciliation", "customer_360", "outlet_profit_report",
    "returns_reason_mix", "ledger_net_by_item_month", "daily_stock_levels", "rolling_active_customers",
    "linked_customers", "revenue_restatement", "streaming_refund_control",
    "late_arrival_report", "sales_rollup_channel_year_month", "top_items_by_category",
    "category_year_over_year", "sales_returns_matched", "customer_lifetime_value", "customer_rfm_segments",
    "customer_running_spend", "customer_return_ratio", "customer_cohort_retention", "inventory_weekly_change",
    "inventory_weeks_of_cover", "item_version_check", "item_pair_affinity",
)


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
