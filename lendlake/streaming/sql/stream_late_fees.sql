-- One bill per unbilled loan, from the first of its scans that is late.
with scans as (select return_id, borrow_id, actualreturndate as back from loan_returns)
select borrow_id as borrowingid, return_id, employee_id as employeeid,
       (priceperday * (back::date - borrowdate::date))::decimal(18, 2) as amount,
       (5.00 * (back::date - expectedreturndate::date))::decimal(18, 2) as fineamount,
       (amount + fineamount)::decimal(18, 2) as totalamount,
       'Late return' as note,
       0 as status
from scans
join borrows on borrows.id = borrow_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
where back > expectedreturndate and not exists (from payments where payments.borrowingid = borrow_id)
qualify row_number() over (partition by borrow_id order by return_id) = 1
