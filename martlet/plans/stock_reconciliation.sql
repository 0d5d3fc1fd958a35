with counts as (
    select inv_item_sk as item_sk, inv_warehouse_sk as warehouse_sk, inv_date_sk as date_sk, max(inv_quantity_on_hand) as quantity
    from inventory where inv_quantity_on_hand is not null group by all
), periods as (
    select *, lag(date_sk) over w as previous_date_sk, lag(quantity) over w as previous_quantity
    from counts window w as (partition by item_sk, warehouse_sk order by date_sk)
), moved as (
    select cs_item_sk as item_sk, cs_warehouse_sk as warehouse_sk, cs_ship_date_sk as date_sk, cs_quantity as shipped, 0 as returned
    from (select distinct * exclude (loaded_at) from catalog_sales)
    union all select ws_item_sk, ws_warehouse_sk, ws_ship_date_sk, ws_quantity, 0
    from (select distinct * exclude (loaded_at) from web_sales)
    union all select cr_item_sk, cr_warehouse_sk, cr_returned_date_sk, 0, cr_return_quantity
    from (select distinct * exclude (loaded_at) from catalog_returns)
), sums as (
    select p.item_sk, p.warehouse_sk, p.previous_date_sk, p.date_sk as count_date_sk, p.previous_quantity, p.quantity as quantity_on_hand,
        cast(coalesce(sum(shipped), 0) as bigint) as shipped, cast(coalesce(sum(returned), 0) as bigint) as returned
    from periods p left join moved m on p.item_sk = m.item_sk and p.warehouse_sk = m.warehouse_sk
        and m.date_sk > p.previous_date_sk and m.date_sk <= p.date_sk
    where p.previous_date_sk is not null group by all
)
select *, quantity_on_hand - previous_quantity + shipped - returned as unexplained from sums
