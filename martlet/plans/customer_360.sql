with people as (
    select distinct on (customer_sk) * from customers
    order by customer_sk, first_name nulls first, last_name nulls first, is_preferred_customer nulls first, gender nulls first
), lines as (
    select 'store' as channel, 0 as place, ss_customer_sk as buyer, ss_item_sk as item_sk, ss_sold_date_sk as d, ss_ext_sales_price as price from store_sales
    union all select 'catalog', 1, cs_bill_customer_sk, cs_item_sk, cs_sold_date_sk, cs_ext_sales_price from catalog_sales
    union all select 'web', 2, ws_bill_customer_sk, ws_item_sk, ws_sold_date_sk, ws_ext_sales_price from web_sales
), channel as (
    select distinct on (buyer) buyer, channel from (select buyer, channel, place, count(*) as n from lines group by all) order by buyer, n desc, place
), home as (
    select distinct on (buyer) buyer, store_sk from (
        select ss_customer_sk as buyer, ss_store_sk as store_sk, count(distinct ss_ticket_number) as n from store_sales where ss_store_sk is not null group by all
    ) order by buyer, n desc, store_sk
), category as (
    select distinct on (buyer) buyer, category from (
        select buyer, lower(trim(i_category, ' ')) as category, count(*) as n from lines join item on item_sk = i_item_sk where i_category is not null group by all
    ) order by buyer, n desc, category
), totals as (
    select buyer, max(d_date) as last_purchase, sum(price) as spend from lines left join date_dim on d = d_date_sk group by buyer
)
select p.customer_sk, first_name, last_name, is_preferred_customer, gender, channel as main_channel, home.store_sk as home_store_sk,
    store_name as home_store_name, category as favourite_category, last_purchase, cast(coalesce(spend, 0) as decimal(17, 2)) as spend
from people p left join channel on channel.buyer = p.customer_sk left join home on home.buyer = p.customer_sk
left join category on category.buyer = p.customer_sk left join totals on totals.buyer = p.customer_sk
left join stores on stores.store_sk = home.store_sk
