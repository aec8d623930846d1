-- Loans that came back strictly after their due time.
with late as (from borrows where actualreturndate > expectedreturndate)
select title, actualreturndate, expectedreturndate,
       actualreturndate::date - expectedreturndate::date as days_late
from late
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
