-- Late returns whose bills do not add up to what the billing rule gives.
with late as (
    select borrows.id as borrow_id,
           (priceperday * (actualreturndate::date - borrowdate::date)
               + 5.00 * (actualreturndate::date - expectedreturndate::date))::decimal(18, 2) as expected_total
    from borrows
    join bookcopies on bookcopies.id = copy_id
    join books on books.id = book_id
    where actualreturndate > expectedreturndate
)
select borrow_id, expected_total,
       count(paymentid) as payment_count,
       coalesce(sum(totalamount), 0) as billed_total,
       billed_total - expected_total as difference,
       case
           when payment_count = 0 then 'unbilled'
           when expected_total is null then 'unpriced'
           when difference < 0 then 'under'
           when difference > 0 then 'over'
       end as finding
from late
left join payments on borrowingid = borrow_id
group by borrow_id, expected_total
having finding is not null
