with sales as (
    select ss_customer_sk as customer_sk, ss_ext_sales_price as bought, 0 as refunded from store_sales
    union all select cs_bill_customer_sk, cs_ext_sales_price, 0 from catalog_sales
    union all select ws_bill_customer_sk, ws_ext_sales_price, 0 from web_sales
    union all select sr_customer_sk, 0, sr_return_amt from store_returns
    union all select cr_refunded_customer_sk, 0, cr_return_amount from catalog_returns
    union all select wr_refunded_customer_sk, 0, wr_return_amt from web_returns
), totals as (
    select customer_sk, coalesce(sum(bought), 0) as purchases, coalesce(sum(refunded), 0) as refunds
    from sales where customer_sk is not null group by all
)
select *, cast(refunds as double) / cast(purchases as double) as ratio, 2 * refunds > purchases as heavy from totals where purchases > 0
