-- Lines and revenue inside each promotion's run dates, and lines outside.
with l as (
    select ss_promo_sk as promo_sk, ss_sold_date_sk as d, ss_ext_sales_price as x from store_sales
    union all select cs_promo_sk, cs_sold_date_sk, cs_ext_sales_price from catalog_sales
    union all select ws_promo_sk, ws_sold_date_sk, ws_ext_sales_price from web_sales
), j as (
    select p.p_promo_sk, l.x,
           (p.p_start_date_sk is not null and p.p_end_date_sk is not null and l.d is not null
            and l.d between p.p_start_date_sk and p.p_end_date_sk) as inside
    from promotion p left join l on l.promo_sk = p.p_promo_sk
)
select p_promo_sk as promo_sk,
       count(*) filter (where inside) as lines_inside,
       coalesce(sum(x) filter (where inside), 0) as revenue_inside,
       count(*) filter (where not inside) as lines_outside
from j group by p_promo_sk
