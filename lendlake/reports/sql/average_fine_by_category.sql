-- The mean positive fine per free-text category label, over all its spellings.
with fined as (from payments where fineamount > 0)
select min(category) as category, sum(fineamount)::double / count(*) as avg_fine_amount,
       count(*) as payment_count
from fined
join borrows on borrows.id = borrowingid
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
group by lower(rtrim(books.category, ' '))
order by avg_fine_amount desc
