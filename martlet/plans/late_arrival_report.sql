with facts as (
    select 'store_sales' as table_name, ss_sold_date_sk as date_sk, loaded_at from store_sales
    union all select 'catalog_sales', cs_sold_date_sk, loaded_at from catalog_sales
    union all select 'web_sales', ws_sold_date_sk, loaded_at from web_sales
    union all select 'store_returns', sr_returned_date_sk, loaded_at from store_returns
    union all select 'catalog_returns', cr_returned_date_sk, loaded_at from catalog_returns
    union all select 'web_returns', wr_returned_date_sk, loaded_at from web_returns
    union all select 'inventory', inv_date_sk, loaded_at from inventory
), lags as (
    select table_name, cast(date_trunc('month', d_date) as date) as month,
        cast(floor((epoch(loaded_at) - epoch(cast(d_date as timestamp))) / 86400) as int) as lag
    from facts join date_dim on d_date_sk = date_sk
)
select table_name, month, count(*) as rows, count(*) filter (lag >= 7) as late_rows, max(lag) as max_lag_days
from lags group by all
