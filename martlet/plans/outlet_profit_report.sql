with site as (
    select ws_item_sk, ws_order_number, min(ws_web_site_sk) as site_sk from web_sales group by all
), lines as (
    select 'store' as channel, cast(ss_store_sk as varchar) as outlet, ss_ext_sales_price as sales, 0 as returns, ss_net_profit as profit from store_sales
    union all select 'catalog', cp_catalog_page_id, cs_ext_sales_price, 0, cs_net_profit from catalog_sales left join catalog_page on cs_catalog_page_sk = cp_catalog_page_sk
    union all select 'web', web_site_id, ws_ext_sales_price, 0, ws_net_profit from web_sales left join web_site on ws_web_site_sk = web_site_sk
    union all select 'store', cast(sr_store_sk as varchar), 0, sr_return_amt, -sr_net_loss from store_returns
    union all select 'catalog', cp_catalog_page_id, 0, cr_return_amount, -cr_net_loss from catalog_returns left join catalog_page on cr_catalog_page_sk = cp_catalog_page_sk
    union all select 'web', web_site_id, 0, wr_return_amt, -wr_net_loss from web_returns
        left join site on wr_item_sk = ws_item_sk and wr_order_number = ws_order_number left join web_site on site_sk = web_site_sk
)
select cast(2 - grouping(outlet) - grouping(channel) as integer) as level, channel, outlet, cast(sum(coalesce(sales, 0)) as decimal(17, 2)) as sales,
    cast(sum(coalesce(returns, 0)) as decimal(17, 2)) as returns, cast(sum(coalesce(profit, 0)) as decimal(18, 2)) as profit
from lines group by rollup (channel, outlet)
