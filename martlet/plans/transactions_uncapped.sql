-- The enriched signed ledger over every fact row, by the original build's rules:
-- returns carry the call centre in store_sk, catalog returns have no amount,
-- ids hash item and number only; two date lookups (sold, returned).
with sales as (
    select md5(coalesce(cast(ss_item_sk as varchar), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(cast(ss_ticket_number as varchar), '_dbt_utils_surrogate_key_null_')) as sale_id,
           'store_sale' as transaction_type, ss_item_sk as item_sk, ss_customer_sk as customer_sk,
           cast(null as bigint) as call_center_sk, ss_store_sk as store_sk, ss_sales_price as sales_price, ss_sold_date_sk as sold_date_sk
    from store_sales
    union all
    select md5(coalesce(cast(cs_item_sk as varchar), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(cast(cs_order_number as varchar), '_dbt_utils_surrogate_key_null_')),
           'catalog_sale', cs_item_sk, cs_bill_customer_sk, cs_call_center_sk, cast(null as bigint), cs_sales_price, cs_sold_date_sk
    from catalog_sales
    union all
    select md5(coalesce(cast(ws_item_sk as varchar), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(cast(ws_order_number as varchar), '_dbt_utils_surrogate_key_null_')),
           'web_sale', ws_item_sk, ws_bill_customer_sk, cast(null as bigint), cast(null as bigint), ws_sales_price, ws_sold_date_sk
    from web_sales
), returns as (
    select md5(coalesce(cast(sr_item_sk as varchar), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(cast(sr_ticket_number as varchar), '_dbt_utils_surrogate_key_null_')) as return_id,
           'store_return' as transaction_type, sr_item_sk as item_sk, sr_customer_sk as customer_sk,
           cast(null as bigint) as store_sk, sr_return_amt as return_amt, sr_returned_date_sk as return_date_sk
    from store_returns
    union all
    select md5(coalesce(cast(cr_item_sk as varchar), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(cast(cr_order_number as varchar), '_dbt_utils_surrogate_key_null_')),
           'catalog_return', cr_item_sk, cr_returning_customer_sk, cr_call_center_sk, cast(null as decimal(7,2)), cr_returned_date_sk
    from catalog_returns
    union all
    select md5(coalesce(cast(wr_item_sk as varchar), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(cast(wr_order_number as varchar), '_dbt_utils_surrogate_key_null_')),
           'web_return', wr_item_sk, wr_returning_customer_sk, cast(null as bigint), wr_return_amt, wr_returned_date_sk
    from web_returns
), ledger as (
    select return_id as transaction_id, customer_sk, transaction_type, item_sk, cast(null as bigint) as call_center_sk,
           store_sk, -return_amt as transaction_amount, cast(null as bigint) as sold_date_sk, return_date_sk
    from returns
    union all
    select sale_id, customer_sk, transaction_type, item_sk, call_center_sk, store_sk, sales_price, sold_date_sk, cast(null as bigint)
    from sales
)
select l.transaction_id, l.customer_sk, l.transaction_type, l.item_sk, l.call_center_sk, l.store_sk,
       cast(l.transaction_amount as decimal(7,2)) as transaction_amount,
       c.first_name, c.last_name, c.is_preferred_customer, c.gender, s.store_name, s.city, s.state,
       coalesce(sd.d_date, rd.d_date) as transaction_date
from ledger l
left join customers c on l.customer_sk = c.customer_sk
left join stores s on l.store_sk = s.store_sk
left join date_dim sd on l.sold_date_sk = sd.d_date_sk
left join date_dim rd on l.return_date_sk = rd.d_date_sk
