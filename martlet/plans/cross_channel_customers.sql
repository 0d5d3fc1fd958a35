-- Customers buying in at least two channels, lines per channel.
with s as (
    select ss_customer_sk as c, 'store' as ch from store_sales
    union all select cs_bill_customer_sk, 'catalog' from catalog_sales
    union all select ws_bill_customer_sk, 'web' from web_sales
), g as (
    select c as customer_sk, count(*) filter (where ch = 'store') as store_lines,
           count(*) filter (where ch = 'catalog') as catalog_lines, count(*) filter (where ch = 'web') as web_lines
    from s where c is not null group by c
)
select customer_sk,
       cast((store_lines > 0)::int + (catalog_lines > 0)::int + (web_lines > 0)::int as integer) as channels,
       store_lines, catalog_lines, web_lines
from g where (store_lines > 0)::int + (catalog_lines > 0)::int + (web_lines > 0)::int >= 2
