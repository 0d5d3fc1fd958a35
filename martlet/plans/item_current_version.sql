-- The current version of every product (open version, else latest start then largest key).
with v as (
    select *, count(*) over (partition by i_item_id) as version_count,
           count(*) filter (where i_rec_end_date is null) over (partition by i_item_id) as open_versions
    from item
), r as (
    select *, row_number() over (partition by i_item_id order by
        case when open_versions = 1 and i_rec_end_date is null then 0 else 1 end,
        i_rec_start_date desc, i_item_sk desc) as rn
    from v
)
select i_item_id as item_id, i_item_sk as item_sk, i_rec_start_date as rec_start_date, i_current_price as current_price,
       i_brand as brand, i_category as category, version_count
from r where rn = 1
