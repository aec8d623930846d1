-- The stored and the new bills of the loans that dated slips return.
with slips as (
    select member_id, copy_id, min(try_cast(slipdate as timestamp)) as back
    from loan_returns
    where borrow_id is null
      and regexp_full_match(slipdate, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      and not starts_with(slipdate, '0000')
    group by all
),
returned as (
    from borrows join slips using (member_id, copy_id) where back is not null
)
select payments.*, false as is_new, back as actualreturndate
from payments
join returned on returned.id = borrowingid
union all
select (select greatest(max(paymentid), 0) from payments) + row_number() over (order by returned.id),
       returned.id, employee_id,
       (priceperday * (back::date - borrowdate::date))::decimal(18, 2) as fee,
       (5.00 * (back::date - expectedreturndate::date))::decimal(18, 2) as fine,
       (fee + fine)::decimal(18, 2), 'Late return', 0, true, back
from returned
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
anti join payments on borrowingid = returned.id
where back > expectedreturndate
