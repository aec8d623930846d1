-- Bills whose fine is above the threshold.
with high as (from payments where fineamount > 10.00)
select paymentid, fullname as member_name, title as book_title, fineamount, expectedreturndate,
       actualreturndate, actualreturndate::date - expectedreturndate::date as days_late
from high
join borrows on borrows.id = borrowingid
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
order by fineamount desc
