-- Rows and signed amount per transaction date and type of the uncapped ledger.
with sales as (
    select 'store_sale' as transaction_type, ss_customer_sk as customer_sk, ss_store_sk as store_sk, ss_sales_price as amount, ss_sold_date_sk as date_key from store_sales
    union all select 'catalog_sale', cs_bill_customer_sk, null, cs_sales_price, cs_sold_date_sk from catalog_sales
    union all select 'web_sale', ws_bill_customer_sk, null, ws_sales_price, ws_sold_date_sk from web_sales
    union all select 'store_return', sr_customer_sk, null, -sr_return_amt, sr_returned_date_sk from store_returns
    union all select 'catalog_return', cr_returning_customer_sk, cr_call_center_sk, null, cr_returned_date_sk from catalog_returns
    union all select 'web_return', wr_returning_customer_sk, null, -wr_return_amt, wr_returned_date_sk from web_returns
), ledger as (
    select l.transaction_type, l.amount, d.d_date as transaction_date
    from sales l
    left join customers c on l.customer_sk = c.customer_sk
    left join stores s on l.store_sk = s.store_sk
    left join date_dim d on l.date_key = d.d_date_sk
)
select transaction_date, transaction_type, count(*) as transactions, sum(amount) as amount
from ledger group by transaction_date, transaction_type
