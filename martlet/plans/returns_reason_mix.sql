with lines as (
    select 'store' as channel, sr_reason_sk as reason_sk, sr_returned_date_sk as d, sr_return_amt as amount from store_returns
    union all select 'catalog', cr_reason_sk, cr_returned_date_sk, cr_return_amount from catalog_returns
    union all select 'web', wr_reason_sk, wr_returned_date_sk, wr_return_amt from web_returns
), mix as (
    select cast(date_trunc('month', d_date) as date) as month, channel, reason_sk, count(*) as returns,
        cast(sum(coalesce(amount, 0)) as decimal(17, 2)) as amount
    from lines join date_dim on d = d_date_sk group by all
)
select month, channel, reason_sk, r_reason_desc as reason_desc, returns, amount,
    cast(amount as double) / nullif(cast(sum(amount) over (partition by month, channel) as double), 0) as share
from mix left join reason on reason_sk = r_reason_sk
