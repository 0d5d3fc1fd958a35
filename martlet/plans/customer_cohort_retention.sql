with sales as (
    select ss_customer_sk as customer_sk, ss_sold_date_sk as date_sk from store_sales
    union all select cs_bill_customer_sk, cs_sold_date_sk from catalog_sales
    union all select ws_bill_customer_sk, ws_sold_date_sk from web_sales
), months as (
    select distinct customer_sk, cast(date_trunc('month', d_date) as date) as month
    from sales join date_dim on d_date_sk = date_sk where customer_sk is not null
), members as (
    select *, min(month) over (partition by customer_sk) as cohort_month from months
)
select cohort_month, cast(date_diff('month', cohort_month, month) as int) as months_since, count(*) as active_customers,
    max(count(*)) filter (month = cohort_month) over (partition by cohort_month) as cohort_size
from members group by cohort_month, month
