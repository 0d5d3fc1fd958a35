with lines as (
    select distinct ss_ticket_number as ticket, ss_item_sk as item from store_sales
), items as (
    select item, count(*) as tickets from lines group by all
), pairs as (
    select a.item as item_a, b.item as item_b, count(*) as tickets
    from lines a join lines b on a.ticket = b.ticket and a.item < b.item group by all having count(*) >= 5
)
select item_a, item_b, p.tickets, p.tickets / (select count(distinct ticket) from lines) as support,
    p.tickets / a.tickets as confidence_ab, p.tickets / b.tickets as confidence_ba
from pairs p join items a on a.item = item_a join items b on b.item = item_b
