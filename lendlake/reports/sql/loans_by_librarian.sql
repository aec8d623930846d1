-- The loans that one librarian issued.
with issued as (from borrows where employee_id = 2005)
select issued.id as borrow_id, fullname as member_name, title, borrowdate
from issued
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
