-- Unpaid bills per member, split by the days since their loans came back.
with unpaid as (
    select member_id, totalamount, date '2025-04-15' - actualreturndate::date as age
    from payments
    left join borrows on borrows.id = borrowingid
    where status = 0
)
select member_id, count(*) as payment_count,
       coalesce(sum(totalamount) filter (age <= 30), 0) as days_to_30,
       coalesce(sum(totalamount) filter (age between 31 and 60), 0) as days_31_60,
       coalesce(sum(totalamount) filter (age between 61 and 90), 0) as days_61_90,
       coalesce(sum(totalamount) filter (age > 90), 0) as days_over_90,
       coalesce(sum(totalamount) filter (age is null), 0) as undated,
       days_to_30 + days_31_60 + days_61_90 + days_over_90 + undated as total_unpaid
from unpaid
group by member_id
