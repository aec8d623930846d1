-- The missing bills of late returns, numbered in order of their loans.
with unbilled as (
    from borrows anti join payments on borrowingid = id where actualreturndate > expectedreturndate
)
select unbilled.id as borrowingid,
       (select greatest(max(paymentid), 0) from payments)
           + row_number() over (order by unbilled.id) as paymentid,
       employee_id as employeeid,
       (priceperday * (actualreturndate::date - borrowdate::date))::decimal(18, 2) as amount,
       (5.00 * (actualreturndate::date - expectedreturndate::date))::decimal(18, 2) as fineamount,
       (amount + fineamount)::decimal(18, 2) as totalamount,
       'Late return' as note,
       0 as status
from unbilled
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
