-- Days from sale to shipment per channel and ship mode.
with l as (
    select 'catalog' as channel, cs_ship_mode_sk as ship_mode_sk, cs_ship_date_sk - cs_sold_date_sk as lag from catalog_sales
    where cs_ship_date_sk is not null and cs_sold_date_sk is not null and cs_sold_date_sk > 0
    union all
    select 'web', ws_ship_mode_sk, ws_ship_date_sk - ws_sold_date_sk from web_sales
    where ws_ship_date_sk is not null and ws_sold_date_sk is not null and ws_sold_date_sk > 0
)
select channel, ship_mode_sk, count(*) as lines, avg(lag)::double as avg_lag, max(lag) as max_lag, count(*) filter (where lag > 30) as late_lines
from l group by 1, 2
