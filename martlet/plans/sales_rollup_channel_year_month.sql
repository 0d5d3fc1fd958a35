with sales as (
    select 'store' as channel, ss_sold_date_sk as date_sk, ss_ext_sales_price as amount from store_sales
    union all select 'catalog', cs_sold_date_sk, cs_ext_sales_price from catalog_sales
    union all select 'web', ws_sold_date_sk, ws_ext_sales_price from web_sales
)
select cast(3 - (grouping(channel) + grouping(d_year) + grouping(d_moy)) as int) as level,
    channel, cast(d_year as int) as year, cast(d_moy as int) as month, sum(coalesce(amount, 0)) as revenue, count(*) as lines
from sales join date_dim on d_date_sk = date_sk
group by rollup (channel, d_year, d_moy)
having count(*) > 0
