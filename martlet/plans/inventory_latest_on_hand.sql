-- Latest counted stock per item and warehouse (largest quantity when that date's rows disagree).
with c as (select * from inventory where inv_quantity_on_hand is not null),
l as (select inv_item_sk, inv_warehouse_sk, max(inv_date_sk) as date_sk from c group by 1, 2)
select l.inv_item_sk as item_sk, l.inv_warehouse_sk as warehouse_sk, d.d_date as count_date, max(c.inv_quantity_on_hand) as quantity_on_hand
from l join c on c.inv_item_sk = l.inv_item_sk and c.inv_warehouse_sk = l.inv_warehouse_sk and c.inv_date_sk = l.date_sk
left join date_dim d on d.d_date_sk = l.date_sk
group by 1, 2, 3
