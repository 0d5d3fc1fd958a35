with stock as (
    select inv_item_sk as item_sk, inv_warehouse_sk as warehouse_sk, max_by(inv_quantity_on_hand, (inv_date_sk, inv_quantity_on_hand)) as on_hand
    from inventory where inv_quantity_on_hand is not null group by all
), shipped as (
    select cs_item_sk as item_sk, cs_warehouse_sk as warehouse_sk, cs_quantity as quantity from catalog_sales
    union all select ws_item_sk, ws_warehouse_sk, ws_quantity from web_sales
), demand as (
    select item_sk, warehouse_sk, sum(quantity) / 156.0::double as weekly_demand from shipped group by all
)
select item_sk, warehouse_sk, on_hand, coalesce(weekly_demand, 0) as weekly_demand, on_hand / nullif(weekly_demand, 0) as weeks_of_cover
from stock left join demand using (item_sk, warehouse_sk)
