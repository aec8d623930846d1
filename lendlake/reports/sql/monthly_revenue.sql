-- Paid bills by the month in which their loan came back.
with booked as (
    select payments.*, year(actualreturndate) as "year", month(actualreturndate) as "month"
    from payments
    join borrows on borrows.id = borrowingid
    where status = 1
)
select "year", "month", count(*) as payment_count, sum(amount) as borrowing_revenue,
       sum(fineamount) as fine_revenue, sum(totalamount) as total_revenue
from booked
group by all
order by "year" desc nulls last, "month" desc
