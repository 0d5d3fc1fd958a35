with sales as (
    select ss_customer_sk as customer_sk, ss_ext_sales_price as amount, ss_sold_date_sk as date_sk from store_sales
    union all select cs_bill_customer_sk, cs_ext_sales_price, cs_sold_date_sk from catalog_sales
    union all select ws_bill_customer_sk, ws_ext_sales_price, ws_sold_date_sk from web_sales
), days as (
    select customer_sk, d_date as sold_date, sum(coalesce(amount, 0)) as day_amount
    from sales join date_dim on d_date_sk = date_sk where customer_sk is not null group by all
)
select *, sum(day_amount) over (partition by customer_sk order by sold_date) as running_amount from days
