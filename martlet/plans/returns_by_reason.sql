-- Return lines, quantity, amount and net loss per channel and reason.
with r as (
    select 'store' as channel, sr_reason_sk as reason_sk, sr_return_quantity as q, sr_return_amt as amount, sr_net_loss as net_loss from store_returns
    union all select 'catalog', cr_reason_sk, cr_return_quantity, cr_return_amount, cr_net_loss from catalog_returns
    union all select 'web', wr_reason_sk, wr_return_quantity, wr_return_amt, wr_net_loss from web_returns
)
select channel, reason_sk, count(*) as returns, sum(q) as quantity, sum(amount) as amount, sum(net_loss) as net_loss
from r group by channel, reason_sk
