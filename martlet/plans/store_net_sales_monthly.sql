-- Gross sales, returns and net sales per store and calendar month.
with s as (
    select ss_store_sk as store_sk, date_trunc('month', d.d_date) as month, ss_ext_sales_price as gross, cast(null as decimal(7,2)) as ret
    from store_sales join date_dim d on ss_sold_date_sk = d.d_date_sk where ss_store_sk is not null
    union all
    select sr_store_sk, date_trunc('month', d.d_date), null, sr_return_amt
    from store_returns join date_dim d on sr_returned_date_sk = d.d_date_sk where sr_store_sk is not null
)
select store_sk, cast(month as date) as month, coalesce(sum(gross), 0) as gross_sales, coalesce(sum(ret), 0) as returns,
       coalesce(sum(gross), 0) - coalesce(sum(ret), 0) as net_sales
from s group by store_sk, month
