with recursive orders as (
    select cs_bill_customer_sk as a, cs_ship_customer_sk as b from catalog_sales
    union all select ws_bill_customer_sk, ws_ship_customer_sk from web_sales
), links as (
    select a, b from orders where a <> b and a <> 1 and b <> 1 union select b, a from orders where a <> b and a <> 1 and b <> 1
), reached as (
    select a, b from links union select r.a, l.b from reached r join links l on r.b = l.a
)
select a as customer_sk, min(b) as group_id, count(*) as group_size, (select count(*) from links where links.a = reached.a) as direct_links
from reached group by a
