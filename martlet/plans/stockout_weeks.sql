-- Distinct out-of-stock counts and warehouses per item.
with z as (select distinct inv_item_sk, inv_warehouse_sk, inv_date_sk from inventory where inv_quantity_on_hand = 0)
select inv_item_sk as item_sk, count(*) as stockouts, count(distinct inv_warehouse_sk) as warehouses from z group by 1
