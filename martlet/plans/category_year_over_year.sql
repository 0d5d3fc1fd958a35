with sales as (
    select ss_item_sk as item_sk, ss_sold_date_sk as date_sk, ss_ext_sales_price as amount from store_sales
    union all select cs_item_sk, cs_sold_date_sk, cs_ext_sales_price from catalog_sales
    union all select ws_item_sk, ws_sold_date_sk, ws_ext_sales_price from web_sales
), years as (
    select lower(trim(i_category)) as category, cast(d_year as int) as year, sum(coalesce(amount, 0)) as revenue
    from sales join item on i_item_sk = item_sk join date_dim on d_date_sk = date_sk where i_category is not null group by all
)
select a.category, a.year, a.revenue, b.revenue as prior_revenue,
    case when b.revenue <> 0 then cast(a.revenue as double) / cast(b.revenue as double) - 1 end as growth
from years a left join years b on b.category = a.category and b.year = a.year - 1
