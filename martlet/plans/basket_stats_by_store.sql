-- Tickets, lines per ticket and ticket value per store.
with t as (
    select ss_store_sk, ss_ticket_number, count(*) as lines, sum(coalesce(ss_ext_sales_price, 0)) as value
    from store_sales where ss_store_sk is not null group by 1, 2
)
select ss_store_sk as store_sk, count(*) as tickets, avg(lines)::double as avg_lines, avg(value)::double as avg_value, max(value) as max_value
from t group by 1
