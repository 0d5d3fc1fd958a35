select a.i_item_id as item_id, a.i_item_sk as item_sk_a, b.i_item_sk as item_sk_b,
    case when a.i_rec_end_date is null and b.i_rec_end_date is null then 'two_open' else 'overlap' end as problem
from item a join item b on a.i_item_id = b.i_item_id and a.i_item_sk < b.i_item_sk
where a.i_rec_start_date <= coalesce(b.i_rec_end_date, date '9999-12-31') and b.i_rec_start_date <= coalesce(a.i_rec_end_date, date '9999-12-31')
