with counts as (
    select inv_item_sk as item_sk, inv_warehouse_sk as warehouse_sk, d_date as count_date, max(inv_quantity_on_hand) as quantity_on_hand
    from inventory join date_dim on d_date_sk = inv_date_sk where inv_quantity_on_hand is not null group by all
)
select *, lag(quantity_on_hand) over w as previous_quantity, quantity_on_hand - lag(quantity_on_hand) over w as change
from counts window w as (partition by item_sk, warehouse_sk order by count_date)
