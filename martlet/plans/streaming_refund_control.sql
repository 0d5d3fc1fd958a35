with sold as (
    select 'store' as channel, ss_item_sk as item_sk, ss_ticket_number as number, max(ss_quantity) as sold_quantity from store_sales group by all
    union all select 'catalog', cs_item_sk, cs_order_number, max(cs_quantity) from catalog_sales group by all
    union all select 'web', ws_item_sk, ws_order_number, max(ws_quantity) from web_sales group by all
), returned as (
    select 'store' as channel, sr_item_sk as item_sk, sr_ticket_number as number, cast(coalesce(sum(sr_return_quantity), 0) as bigint) as returned_quantity
    from (select distinct * exclude (loaded_at) from store_returns) group by all
    union all select 'catalog', cr_item_sk, cr_order_number, cast(coalesce(sum(cr_return_quantity), 0) as bigint)
    from (select distinct * exclude (loaded_at) from catalog_returns) group by all
    union all select 'web', wr_item_sk, wr_order_number, cast(coalesce(sum(wr_return_quantity), 0) as bigint)
    from (select distinct * exclude (loaded_at) from web_returns) group by all
)
select r.channel, r.item_sk, r.number, s.sold_quantity, r.returned_quantity,
    case when s.channel is null then 'no_sale' when s.sold_quantity is null then 'unknown'
        when r.returned_quantity > s.sold_quantity then 'exceeds' else 'covered' end as status
from returned r left join sold s on r.channel = s.channel and r.item_sk = s.item_sk and r.number = s.number
