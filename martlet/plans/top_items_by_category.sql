with sales as (
    select ss_item_sk as item_sk, ss_ext_sales_price as amount from store_sales
    union all select cs_item_sk, cs_ext_sales_price from catalog_sales
    union all select ws_item_sk, ws_ext_sales_price from web_sales
), items as (
    select lower(trim(i_category)) as category, item_sk, sum(amount) as revenue
    from sales join item on i_item_sk = item_sk where i_category is not null group by all
)
select category, cast(row_number() over (partition by category order by revenue desc nulls last, item_sk) as int) as rank, item_sk, revenue
from items qualify rank <= 10
