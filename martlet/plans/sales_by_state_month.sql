-- Store revenue, distinct tickets and lines per store state and month.
select upper(trim(st.state)) as state, cast(date_trunc('month', d.d_date) as date) as month,
       sum(ss_ext_sales_price) as revenue, count(distinct ss_ticket_number) as tickets, count(*) as lines
from store_sales
join date_dim d on ss_sold_date_sk = d.d_date_sk
left join stores st on ss_store_sk = st.store_sk
group by 1, 2
