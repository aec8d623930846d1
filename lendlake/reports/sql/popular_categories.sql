-- Loans per category name, for the categories that have a copy.
with copies as (
    select book_id, (select count(*) from borrows where copy_id = bookcopies.id) as loans from bookcopies
)
select min(name) as category_name, sum(loans)::bigint as borrow_count
from copies
join books on books.id = book_id
join categories on categories.id = category_id
group by lower(rtrim(name, ' '))
order by borrow_count desc
