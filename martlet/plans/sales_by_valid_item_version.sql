with lines as (
    select ss_item_sk as item_sk, ss_sold_date_sk as d, ss_ext_sales_price as price from store_sales
    union all select cs_item_sk, cs_sold_date_sk, cs_ext_sales_price from catalog_sales
    union all select ws_item_sk, ws_sold_date_sk, ws_ext_sales_price from web_sales
), dated as (
    select l.item_sk, i.i_item_id as item_id, d.d_date as day, l.price
    from lines l join date_dim d on l.d = d.d_date_sk join item i on l.item_sk = i.i_item_sk
), days as (
    select distinct item_id, day from dated
), valid as (
    select days.item_id, days.day, arg_max(v.i_item_sk, (v.i_rec_start_date, v.i_item_sk)) as valid_item_sk
    from days left join item v on v.i_item_id = days.item_id and v.i_rec_start_date <= days.day
        and (v.i_rec_end_date is null or v.i_rec_end_date >= days.day)
    group by days.item_id, days.day
)
select item_sk, valid_item_sk, dated.item_id, count(*) as lines, cast(sum(coalesce(price, 0)) as decimal(17, 2)) as revenue
from dated join valid on dated.item_id = valid.item_id and dated.day = valid.day
group by item_sk, valid_item_sk, dated.item_id
