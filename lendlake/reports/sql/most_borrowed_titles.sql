-- Loans per title, over all its spellings.
select min(title) as title, count(*) as borrow_count
from borrows
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
group by lower(rtrim(books.title, ' '))
order by borrow_count desc
