"""Each query with a reference statement returns the same bag of rows as DuckDB over the raw tables."""

import os

import duckdb
import pytest

from martlet.jobs import builds, ledger, quality, reports
from martlet.plans import REFERENCE_SQL, reference_sql
from tests.helpers import bag

JOBS = {
    "transactions_uncapped": ledger.transactions_uncapped,
    "daily_channel_sales": reports.daily_channel_sales,
    "store_net_sales_monthly": reports.store_net_sales_monthly,
    "sales_by_state_month": reports.sales_by_state_month,
    "store_monthly_rank": reports.store_monthly_rank,
    "returns_by_reason": reports.returns_by_reason,
    "return_rate_by_item": reports.return_rate_by_item,
    "cross_channel_customers": reports.cross_channel_customers,
    "orphan_returns": reports.orphan_returns,
    "stockout_weeks": reports.stockout_weeks,
    "inventory_latest_on_hand": reports.inventory_latest_on_hand,
    "basket_stats_by_store": reports.basket_stats_by_store,
    "ship_lag_by_mode": reports.ship_lag_by_mode,
    "duplicate_delivery_report": quality.duplicate_delivery_report,
    "item_current_version": reports.item_current_version,
    "promotion_lift": reports.promotion_lift,
    "weekday_sales_pivot": reports.weekday_sales_pivot,
    "sales_by_valid_item_version": reports.sales_by_valid_item_version,
    "stock_reconciliation": reports.stock_reconciliation,
    "customer_360": reports.customer_360,
    "outlet_profit_report": reports.outlet_profit_report,
    "returns_reason_mix": reports.returns_reason_mix,
    "ledger_net_by_item_month": reports.ledger_net_by_item_month,
    "daily_stock_levels": reports.daily_stock_levels,
    "rolling_active_customers": reports.rolling_active_customers,
    "linked_customers": reports.linked_customers,
    "revenue_restatement": reports.revenue_restatement,
    "streaming_refund_control": builds.streaming_refund_control,
    "late_arrival_report": quality.late_arrival_report,
    "sales_rollup_channel_year_month": reports.sales_rollup_channel_year_month,
    "top_items_by_category": reports.top_items_by_category,
    "category_year_over_year": reports.category_year_over_year,
    "sales_returns_matched": reports.sales_returns_matched,
    "customer_lifetime_value": reports.customer_lifetime_value,
    "customer_rfm_segments": reports.customer_rfm_segments,
    "customer_running_spend": reports.customer_running_spend,
    "customer_return_ratio": reports.customer_return_ratio,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "inventory_weekly_change": reports.inventory_weekly_change,
    "inventory_weeks_of_cover": reports.inventory_weeks_of_cover,
    "item_version_check": quality.item_version_check,
    "item_pair_affinity": reports.item_pair_affinity,
}

TABLES = ("store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns", "web_returns",
          "inventory", "customers", "stores", "date_dim", "item", "promotion",
          "reason", "catalog_page", "web_site")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return c


def test_every_reference_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, con, folder, name):
    got = JOBS[name](spark, folder)
    want_rel = con.sql(reference_sql(name))
    assert got.columns == list(want_rel.columns)
    assert bag(got.collect()) == bag(want_rel.fetchall())
