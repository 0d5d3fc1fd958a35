with sales as (
    select 'store' as channel, ss_item_sk as item_sk, ss_ticket_number as number, ss_quantity as quantity, ss_sold_date_sk as date_sk from store_sales
    union all select 'catalog', cs_item_sk, cs_order_number, cs_quantity, cs_sold_date_sk from catalog_sales
    union all select 'web', ws_item_sk, ws_order_number, ws_quantity, ws_sold_date_sk from web_sales
), lines as (
    select channel, item_sk, number, max(quantity) as sold_quantity, min(date_sk) as sold_date_sk from sales group by all
), returned as (
    select 'store' as channel, sr_item_sk as item_sk, sr_ticket_number as number, sr_return_quantity as return_quantity, sr_returned_date_sk as return_date_sk from store_returns
    union all select 'catalog', cr_item_sk, cr_order_number, cr_return_quantity, cr_returned_date_sk from catalog_returns
    union all select 'web', wr_item_sk, wr_order_number, wr_return_quantity, wr_returned_date_sk from web_returns
)
select channel, item_sk, number, return_quantity, sold_quantity, sold_date_sk, return_date_sk,
    case when return_date_sk >= 0 and sold_date_sk >= 0 then return_date_sk - sold_date_sk end as days_to_return
from returned join lines using (channel, item_sk, number)
