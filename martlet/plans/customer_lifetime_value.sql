with sales as (
    select 'store' as channel, ss_customer_sk as customer_sk, ss_ticket_number as number, ss_ext_sales_price as amount, ss_sold_date_sk as date_sk from store_sales
    union all select 'catalog', cs_bill_customer_sk, cs_order_number, cs_ext_sales_price, cs_sold_date_sk from catalog_sales
    union all select 'web', ws_bill_customer_sk, ws_order_number, ws_ext_sales_price, ws_sold_date_sk from web_sales
), bought as (
    select customer_sk, count(distinct (channel, number)) as orders, count(*) as lines, sum(amount) as gross, min(d_date) as first_purchase, max(d_date) as last_purchase
    from sales left join date_dim on d_date_sk = date_sk where customer_sk is not null group by all
), refunds as (
    select sr_customer_sk as customer_sk, sr_return_amt as amount from store_returns
    union all select cr_refunded_customer_sk, cr_return_amount from catalog_returns
    union all select wr_refunded_customer_sk, wr_return_amt from web_returns
), given as (
    select customer_sk, sum(amount) as refunded from refunds where customer_sk is not null group by all
)
select customer_sk, coalesce(orders, 0) as orders, coalesce(lines, 0) as lines, coalesce(gross, 0) as gross, coalesce(refunded, 0) as refunded,
    coalesce(gross, 0) - coalesce(refunded, 0) as net, first_purchase, last_purchase
from bought full join given using (customer_sk)
