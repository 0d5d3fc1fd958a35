"""Declared schemas of the raw source tables.

These are the column lists the staging layer expects from the warehouse, in
source order and under their source (prefixed) names. ``loaded_at`` is not part
of a declared source schema: it is the load time the landing process adds to
every fact and stock-count row, and it is read alongside the declared columns
wherever a job needs it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fact and dimension tables as delivered, prefixed column names in source order.
RAW_DDL: dict[str, str] = {
    "store_sales": (
        "ss_sold_date_sk bigint, ss_sold_time_sk bigint, ss_item_sk bigint, ss_customer_sk bigint, "
        "ss_cdemo_sk bigint, ss_hdemo_sk bigint, ss_addr_sk bigint, ss_store_sk bigint, ss_promo_sk bigint, "
        "ss_ticket_number bigint, ss_quantity int, ss_wholesale_cost decimal(7,2), ss_list_price decimal(7,2), "
        "ss_sales_price decimal(7,2), ss_ext_discount_amt decimal(7,2), ss_ext_sales_price decimal(7,2), "
        "ss_ext_wholesale_cost decimal(7,2), ss_ext_list_price decimal(7,2), ss_ext_tax decimal(7,2), "
        "ss_coupon_amt decimal(7,2), ss_net_paid decimal(7,2), ss_net_paid_inc_tax decimal(7,2), "
        "ss_net_profit decimal(7,2)"
    ),
    "catalog_sales": (
        "cs_sold_date_sk bigint, cs_sold_time_sk bigint, cs_ship_date_sk bigint, cs_bill_customer_sk bigint, "
        "cs_bill_cdemo_sk bigint, cs_bill_hdemo_sk bigint, cs_bill_addr_sk bigint, cs_ship_customer_sk bigint, "
        "cs_ship_cdemo_sk bigint, cs_ship_hdemo_sk bigint, cs_ship_addr_sk bigint, cs_call_center_sk bigint, "
        "cs_catalog_page_sk bigint, cs_ship_mode_sk bigint, cs_warehouse_sk bigint, cs_item_sk bigint, "
        "cs_promo_sk bigint, cs_order_number bigint, cs_quantity int, cs_wholesale_cost decimal(7,2), "
        "cs_list_price decimal(7,2), cs_sales_price decimal(7,2), cs_ext_discount_amt decimal(7,2), "
        "cs_ext_sales_price decimal(7,2), cs_ext_wholesale_cost decimal(7,2), cs_ext_list_price decimal(7,2), "
        "cs_ext_tax decimal(7,2), cs_coupon_amt decimal(7,2), cs_ext_ship_cost decimal(7,2), "
        "cs_net_paid decimal(7,2), cs_net_paid_inc_tax decimal(7,2), cs_net_paid_inc_ship decimal(7,2), "
        "cs_net_paid_inc_ship_tax decimal(7,2), cs_net_profit decimal(7,2)"
    ),
    "web_sales": (
        "ws_sold_date_sk bigint, ws_sold_time_sk bigint, ws_ship_date_sk bigint, ws_item_sk bigint, "
        "ws_bill_customer_sk bigint, ws_bill_cdemo_sk bigint, ws_bill_hdemo_sk bigint, ws_bill_addr_sk bigint, "
        "ws_ship_customer_sk bigint, ws_ship_cdemo_sk bigint, ws_ship_hdemo_sk bigint, ws_ship_addr_sk bigint, "
        "ws_web_page_sk bigint, ws_web_site_sk bigint, ws_ship_mode_sk bigint, ws_warehouse_sk bigint, "
        "ws_promo_sk bigint, ws_order_number bigint, ws_quantity int, ws_wholesale_cost decimal(7,2), "
        "ws_list_price decimal(7,2), ws_sales_price decimal(7,2), ws_ext_discount_amt decimal(7,2), "
        "ws_ext_sales_price decimal(7,2), ws_ext_wholesale_cost decimal(7,2), ws_ext_list_price decimal(7,2), "
        "ws_ext_tax decimal(7,2), ws_coupon_amt decimal(7,2), ws_ext_ship_cost decimal(7,2), "
        "ws_net_paid decimal(7,2), ws_net_paid_inc_tax decimal(7,2), ws_net_paid_inc_ship decimal(7,2), "
        "ws_net_paid_inc_ship_tax decimal(7,2), ws_net_profit decimal(7,2)"
    ),
    "store_returns": (
        "sr_returned_date_sk bigint, sr_return_time_sk bigint, sr_item_sk bigint, sr_customer_sk bigint, "
        "sr_cdemo_sk bigint, sr_hdemo_sk bigint, sr_addr_sk bigint, sr_store_sk bigint, sr_reason_sk bigint, "
        "sr_ticket_number bigint, sr_return_quantity int, sr_return_amt decimal(7,2), "
        "sr_return_tax decimal(7,2), sr_return_amt_inc_tax decimal(7,2), sr_fee decimal(7,2), "
        "sr_return_ship_cost decimal(7,2), sr_refunded_cash decimal(7,2), sr_reversed_charge decimal(7,2), "
        "sr_store_credit decimal(7,2), sr_net_loss decimal(7,2)"
    ),
    "catalog_returns": (
        "cr_returned_date_sk bigint, cr_returned_time_sk bigint, cr_item_sk bigint, "
        "cr_refunded_customer_sk bigint, cr_refunded_cdemo_sk bigint, cr_refunded_hdemo_sk bigint, "
        "cr_refunded_addr_sk bigint, cr_returning_customer_sk bigint, cr_returning_cdemo_sk bigint, "
        "cr_returning_hdemo_sk bigint, cr_returning_addr_sk bigint, cr_call_center_sk bigint, "
        "cr_catalog_page_sk bigint, cr_ship_mode_sk bigint, cr_warehouse_sk bigint, cr_reason_sk bigint, "
        "cr_order_number bigint, cr_return_quantity int, cr_return_amount decimal(7,2), "
        "cr_return_tax decimal(7,2), cr_return_amt_inc_tax decimal(7,2), cr_fee decimal(7,2), "
        "cr_return_ship_cost decimal(7,2), cr_refunded_cash decimal(7,2), cr_reversed_charge decimal(7,2), "
        "cr_store_credit decimal(7,2), cr_net_loss decimal(7,2)"
    ),
    "web_returns": (
        "wr_returned_date_sk bigint, wr_returned_time_sk bigint, wr_item_sk bigint, "
        "wr_refunded_customer_sk bigint, wr_refunded_cdemo_sk bigint, wr_refunded_hdemo_sk bigint, "
        "wr_refunded_addr_sk bigint, wr_returning_customer_sk bigint, wr_returning_cdemo_sk bigint, "
        "wr_returning_hdemo_sk bigint, wr_returning_addr_sk bigint, wr_web_page_sk bigint, wr_reason_sk bigint, "
        "wr_order_number bigint, wr_return_quantity int, wr_return_amt decimal(7,2), wr_return_tax decimal(7,2), "
        "wr_return_amt_inc_tax decimal(7,2), wr_fee decimal(7,2), wr_return_ship_cost decimal(7,2), "
        "wr_refunded_cash decimal(7,2), wr_reversed_charge decimal(7,2), wr_account_credit decimal(7,2), "
        "wr_net_loss decimal(7,2)"
    ),
    "inventory": (
        "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand int"
    ),
    "date_dim": (
        "d_date_sk bigint, d_date_id string, d_date date, d_month_seq int, d_week_seq int, d_quarter_seq int, "
        "d_year int, d_dow int, d_moy int, d_dom int, d_qoy int, d_fy_year int, d_fy_quarter_seq int, "
        "d_fy_week_seq int, d_day_name string, d_quarter_name string, d_holiday string, d_weekend string, "
        "d_following_holiday string, d_first_dom int, d_last_dom int, d_same_day_ly int, d_same_day_lq int, "
        "d_current_day string, d_current_week string, d_current_month string, d_current_quarter string, "
        "d_current_year string"
    ),
    "item": (
        "i_item_sk bigint, i_item_id string, i_rec_start_date date, i_rec_end_date date, i_item_desc string, "
        "i_current_price decimal(7,2), i_wholesale_cost decimal(7,2), i_brand_id int, i_brand string, "
        "i_class_id int, i_class string, i_category_id int, i_category string, i_manufact_id int, "
        "i_manufact string, i_size string, i_formulation string, i_color string, i_units string, "
        "i_container string, i_manager_id int, i_product_name string"
    ),
    "promotion": (
        "p_promo_sk bigint, p_promo_id string, p_start_date_sk bigint, p_end_date_sk bigint, p_item_sk bigint, "
        "p_cost decimal(15,2), p_response_target int, p_promo_name string, p_channel_dmail string, "
        "p_channel_email string, p_channel_catalog string, p_channel_tv string, p_channel_radio string, "
        "p_channel_press string, p_channel_event string, p_channel_demo string, p_channel_details string, "
        "p_purpose string, p_discount_active string"
    ),
    "warehouse": (
        "w_warehouse_sk bigint, w_warehouse_id string, w_warehouse_name string, w_warehouse_sq_ft int, "
        "w_street_number string, w_street_name string, w_street_type string, w_suite_number string, "
        "w_city string, w_county string, w_state string, w_zip string, w_country string, "
        "w_gmt_offset decimal(5,2)"
    ),
    "catalog_page": (
        "cp_catalog_page_sk bigint, cp_catalog_page_id string, cp_start_date_sk bigint, cp_end_date_sk bigint, "
        "cp_department string, cp_catalog_number int, cp_catalog_page_number int, cp_description string, "
        "cp_type string"
    ),
    "web_page": (
        "wp_web_page_sk bigint, wp_web_page_id string, wp_rec_start_date date, wp_rec_end_date date, "
        "wp_creation_date_sk bigint, wp_access_date_sk bigint, wp_autogen_flag string, wp_customer_sk bigint, "
        "wp_url string, wp_type string, wp_char_count int, wp_link_count int, wp_image_count int, "
        "wp_max_ad_count int"
    ),
    "web_site": (
        "web_site_sk bigint, web_site_id string, web_rec_start_date date, web_rec_end_date date, "
        "web_name string, web_open_date_sk bigint, web_close_date_sk bigint, web_class string, "
        "web_manager string, web_mkt_id int, web_mkt_class string, web_mkt_desc string, "
        "web_market_manager string, web_company_id int, web_company_name string, web_street_number string, "
        "web_street_name string, web_street_type string, web_suite_number string, web_city string, "
        "web_county string, web_state string, web_zip string, web_country string, "
        "web_gmt_offset decimal(5,2), web_tax_percentage decimal(5,2)"
    ),
    "reason": "r_reason_sk bigint, r_reason_id string, r_reason_desc string",
    # Upstream tables built by another system; only these columns are relied on.
    "customers": (
        "customer_sk bigint, first_name string, last_name string, is_preferred_customer boolean, gender string"
    ),
    "stores": "store_sk bigint, store_name string, city string, state string",
}

# Tables whose rows carry a load timestamp next to the declared columns.
LOADED_TABLES = (
    "store_sales",
    "catalog_sales",
    "web_sales",
    "store_returns",
    "catalog_returns",
    "web_returns",
    "inventory",
)

LOADED_AT = "loaded_at"


def declared_schema(table: str, with_loaded_at: bool = False) -> T.StructType:
    """The declared schema of ``table``; optionally with the landing load time appended."""
    schema = T.StructType.fromDDL(RAW_DDL[table])
    if with_loaded_at:
        schema = schema.add(LOADED_AT, T.TimestampType(), True)
    return schema


def declared_columns(table: str) -> list[str]:
    return [f.name for f in declared_schema(table).fields]
