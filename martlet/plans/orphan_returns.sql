-- Return rows with no sale line of their channel.
select 'store' as channel, sr_item_sk as item_sk, sr_ticket_number as number, sr_returned_date_sk as return_date_sk, sr_return_amt as amount, loaded_at
from store_returns r where not exists (select 1 from store_sales s where s.ss_item_sk = r.sr_item_sk and s.ss_ticket_number = r.sr_ticket_number)
union all
select 'catalog', cr_item_sk, cr_order_number, cr_returned_date_sk, cr_return_amount, loaded_at
from catalog_returns r where not exists (select 1 from catalog_sales s where s.cs_item_sk = r.cr_item_sk and s.cs_order_number = r.cr_order_number)
union all
select 'web', wr_item_sk, wr_order_number, wr_returned_date_sk, wr_return_amt, loaded_at
from web_returns r where not exists (select 1 from web_sales s where s.ws_item_sk = r.wr_item_sk and s.ws_order_number = r.wr_order_number)
