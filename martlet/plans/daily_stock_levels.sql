with counts as (
    select inv_item_sk as item_sk, inv_warehouse_sk as warehouse_sk, d_date as counted_on, max(inv_quantity_on_hand) as quantity_on_hand
    from inventory join date_dim on inv_date_sk = d_date_sk where inv_quantity_on_hand is not null group by all
), pairs as (
    select item_sk, warehouse_sk, min(counted_on) as first_day from counts group by all
), days as (
    select item_sk, warehouse_sk, cast(unnest(generate_series(first_day, (select max(counted_on) from counts), interval 1 day)) as date) as day from pairs
)
select d.item_sk, d.warehouse_sk, d.day, c.quantity_on_hand, c.counted_on, cast(d.day - c.counted_on as integer) as days_since_count
from days d asof join counts c on d.item_sk = c.item_sk and d.warehouse_sk = c.warehouse_sk and d.day >= c.counted_on
