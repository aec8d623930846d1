-- The Kaplan-Meier estimate of the share of overdue loans that are still out, per membership type and age.
with overdue as (
    select lower(rtrim(membershiptype, ' ')) as membership,
           (actualreturndate <= timestamp '2025-04-15 12:00') is true as is_back,
           date_diff('day', expectedreturndate::date, if(is_back, actualreturndate::date, date '2025-04-15'))
               as days_overdue
    from borrows
    left join members on members.id = member_id
    where expectedreturndate < timestamp '2025-04-15 12:00'
      and (actualreturndate is null or actualreturndate > expectedreturndate)
),
ages as (
    select membership, days_overdue,
           (sum(count(*)) over (partition by membership order by days_overdue desc))::bigint as at_risk,
           count(*) filter (is_back) as returned, count(*) filter (not is_back) as still_out
    from overdue
    group by membership, days_overdue
)
select *, product(1 - returned / at_risk) over (partition by membership order by days_overdue) as share_out
from ages
