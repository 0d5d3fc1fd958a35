-- Exact repeats and re-delivered lines per raw fact table.
with k as (
    select 'store_sales' as table_name, ss_item_sk as a, ss_ticket_number as b, null::bigint as c, loaded_at from store_sales
    union all select 'catalog_sales', cs_item_sk, cs_order_number, null, loaded_at from catalog_sales
    union all select 'web_sales', ws_item_sk, ws_order_number, null, loaded_at from web_sales
    union all select 'store_returns', sr_item_sk, sr_ticket_number, null, loaded_at from store_returns
    union all select 'catalog_returns', cr_item_sk, cr_order_number, null, loaded_at from catalog_returns
    union all select 'web_returns', wr_item_sk, wr_order_number, null, loaded_at from web_returns
    union all select 'inventory', inv_date_sk, inv_item_sk, inv_warehouse_sk, loaded_at from inventory
), per_key as (
    select table_name, a, b, c, count(*) as n, count(distinct loaded_at) as loads from k group by all
), d as (
    select 'store_sales' as table_name, count(*) as distinct_rows from (select distinct * from store_sales)
    union all select 'catalog_sales', count(*) from (select distinct * from catalog_sales)
    union all select 'web_sales', count(*) from (select distinct * from web_sales)
    union all select 'store_returns', count(*) from (select distinct * from store_returns)
    union all select 'catalog_returns', count(*) from (select distinct * from catalog_returns)
    union all select 'web_returns', count(*) from (select distinct * from web_returns)
    union all select 'inventory', count(*) from (select distinct * from inventory)
)
select p.table_name, sum(n)::bigint as total_rows, max(d.distinct_rows)::bigint as distinct_rows,
       count(*) filter (where n > 1) as repeated_keys, count(*) filter (where loads > 1) as redelivered_keys
from per_key p join d using (table_name) group by p.table_name
