-- Unpaid bills with their member and title.
with unpaid as (from payments where status = 0)
select paymentid, fullname as member_name, title as book_title, amount, fineamount, totalamount, note
from unpaid
join borrows on borrows.id = borrowingid
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
order by totalamount desc nulls last
