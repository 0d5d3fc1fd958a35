-- Quantity sold and returned per item over all channels.
with s as (
    select ss_item_sk as item_sk, ss_quantity as sold, null as returned from store_sales
    union all select cs_item_sk, cs_quantity, null from catalog_sales
    union all select ws_item_sk, ws_quantity, null from web_sales
    union all select sr_item_sk, null, sr_return_quantity from store_returns
    union all select cr_item_sk, null, cr_return_quantity from catalog_returns
    union all select wr_item_sk, null, wr_return_quantity from web_returns
), g as (
    select item_sk, coalesce(sum(sold), 0) as sold_qty, coalesce(sum(returned), 0) as returned_qty from s group by item_sk
)
select item_sk, cast(sold_qty as bigint) as sold_qty, cast(returned_qty as bigint) as returned_qty,
       case when sold_qty = 0 then null else returned_qty::double / sold_qty end as return_rate
from g
