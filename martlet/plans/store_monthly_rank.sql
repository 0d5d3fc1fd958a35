-- Store revenue per month with its dense rank inside the month.
with m as (
    select cast(date_trunc('month', d.d_date) as date) as month, ss_store_sk as store_sk,
           sum(coalesce(ss_ext_sales_price, 0)) as revenue
    from store_sales join date_dim d on ss_sold_date_sk = d.d_date_sk
    where ss_store_sk is not null group by 1, 2
)
select month, store_sk, revenue, cast(dense_rank() over (partition by month order by revenue desc) as integer) as rank from m
