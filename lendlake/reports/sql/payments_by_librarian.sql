-- The bills that one librarian handled.
with handled as (
    select payments.*, fullname as processed_by
    from payments
    join librarians on librarians.id = employeeid
    where employeeid = 2005
)
select paymentid, fullname as member_name, title as book_title, totalamount, processed_by, note
from handled
join borrows on borrows.id = borrowingid
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
order by paymentid
