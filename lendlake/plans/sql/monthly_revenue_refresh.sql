-- Monthly revenue recomputed in full after the scanned returns, and compared with the figures before them.
with paid as (
    select payments.*, actualreturndate as stored_return,
           (select min(scans.actualreturndate) from loan_returns as scans where borrow_id = id) as scanned
    from payments
    join borrows on id = borrowingid
    where status = 1
),
bookings as (
    select *, 'before' as moment, stored_return as returned from paid
    union all
    select *, 'after', coalesce(scanned, stored_return) from paid
),
months as (
    select moment, year(returned) as "year", month(returned) as "month", count(*) as payment_count,
           sum(amount) as borrowing_revenue, sum(fineamount) as fine_revenue, sum(totalamount) as total_revenue
    from bookings
    group by all
)
select * exclude (moment), not bool_or(moment = 'before') as changed
from months
group by all
having bool_or(moment = 'after')
