with bought as (
    select 'store' as channel, ss_customer_sk as customer, ss_sold_date_sk as sold from store_sales
    union all select 'catalog', cs_bill_customer_sk, cs_sold_date_sk from catalog_sales
    union all select 'web', ws_bill_customer_sk, ws_sold_date_sk from web_sales
), dated as (
    select distinct channel, customer, d_date as bought_on from bought join date_dim on sold = d_date_sk where customer is not null
), listed as (
    select * from dated union select 'all', customer, bought_on from dated
), days as (
    select cast(unnest(generate_series(min(bought_on), max(bought_on), interval 1 day)) as date) as day from dated
), channels as (
    select unnest(['store', 'catalog', 'web', 'all']) as channel
)
select c.channel, day,
    count(distinct customer) filter (where bought_on = day) as active_1,
    count(distinct customer) filter (where bought_on > day - 7) as active_7,
    count(distinct customer) as active_28
from channels c cross join days left join listed l on l.channel = c.channel and bought_on <= day and bought_on > day - 28
group by all
