with rows as (
    select 'store' as channel, ss_item_sk as item, ss_ticket_number as number, loaded_at, ss_ext_sales_price as price, ss_sold_date_sk as sold from store_sales
    union all select 'catalog', cs_item_sk, cs_order_number, loaded_at, cs_ext_sales_price, cs_sold_date_sk from catalog_sales
    union all select 'web', ws_item_sk, ws_order_number, loaded_at, ws_ext_sales_price, ws_sold_date_sk from web_sales
), loads as (
    select distinct cast(date_trunc('month', loaded_at) as date) as as_of_month from rows
), standing as (
    select as_of_month, price, sold from loads join rows on loaded_at < as_of_month + interval 1 month
    qualify row_number() over (partition by as_of_month, channel, item, number
        order by loaded_at desc, price desc nulls last, sold desc nulls last) = 1
), months as (
    select cast(date_trunc('month', d_date) as date) as month, as_of_month, count(*) as lines, cast(coalesce(sum(price), 0) as decimal(17, 2)) as revenue
    from standing join date_dim on sold = d_date_sk group by all
)
select *, revenue - lag(revenue, 1, 0) over (partition by month order by as_of_month) as change from months
