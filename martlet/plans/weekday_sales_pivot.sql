-- Store revenue by day of week (0 = Sunday) in seven columns.
select ss_store_sk as store_sk,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 0), 0) as sun,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 1), 0) as mon,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 2), 0) as tue,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 3), 0) as wed,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 4), 0) as thu,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 5), 0) as fri,
  coalesce(sum(coalesce(ss_ext_sales_price, 0)) filter (where d.d_dow = 6), 0) as sat
from store_sales join date_dim d on ss_sold_date_sk = d.d_date_sk
where ss_store_sk is not null group by 1
