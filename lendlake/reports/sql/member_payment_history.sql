-- All bills on one member's loans.
with history as (from borrows where member_id = 1030)
select paymentid, title as book_title, amount as borrowing_fee, fineamount, totalamount, note,
       if(status = 1, 'Paid', 'Unpaid') as payment_status, borrowdate, actualreturndate
from payments
join history on history.id = borrowingid
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
order by borrowdate desc nulls last
