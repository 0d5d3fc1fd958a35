with lines as (
    select ss_item_sk as item_sk, ss_sold_date_sk as d, ss_ext_sales_price as gross, 0 as refunded from store_sales
    union all select cs_item_sk, cs_sold_date_sk, cs_ext_sales_price, 0 from catalog_sales
    union all select ws_item_sk, ws_sold_date_sk, ws_ext_sales_price, 0 from web_sales
    union all select sr_item_sk, sr_returned_date_sk, 0, sr_return_amt from store_returns
    union all select cr_item_sk, cr_returned_date_sk, 0, cr_return_amount from catalog_returns
    union all select wr_item_sk, wr_returned_date_sk, 0, wr_return_amt from web_returns
)
select item_sk, cast(date_trunc('month', d_date) as date) as month, sum(coalesce(gross, 0)) as gross, sum(coalesce(refunded, 0)) as refunded,
    sum(coalesce(gross, 0)) - sum(coalesce(refunded, 0)) as net
from lines left join date_dim on d = d_date_sk group by all
