with sales as (
    select 'store' as channel, ss_customer_sk as customer_sk, ss_ticket_number as number, ss_ext_sales_price as amount, ss_sold_date_sk as date_sk from store_sales
    union all select 'catalog', cs_bill_customer_sk, cs_order_number, cs_ext_sales_price, cs_sold_date_sk from catalog_sales
    union all select 'web', ws_bill_customer_sk, ws_order_number, ws_ext_sales_price, ws_sold_date_sk from web_sales
), measured as (
    select customer_sk, cast(date '2024-01-01' - max(d_date) as int) as recency_days, count(distinct (channel, number)) as frequency, sum(coalesce(amount, 0)) as monetary
    from sales join date_dim on d_date_sk = date_sk where customer_sk is not null group by all
)
select *,
    cast(1 + 5 * (row_number() over (order by recency_days desc, customer_sk) - 1) // count(*) over () as int) as r_score,
    cast(1 + 5 * (row_number() over (order by frequency, customer_sk) - 1) // count(*) over () as int) as f_score,
    cast(1 + 5 * (row_number() over (order by monetary, customer_sk) - 1) // count(*) over () as int) as m_score
from measured
