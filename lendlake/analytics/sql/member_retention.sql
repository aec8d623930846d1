-- Distinct borrowers by the month of their first loan and the months since.
with loans as (
    select member_id, borrowdate,
           date_trunc('month', min(borrowdate) over (partition by member_id))::date as cohort_month
    from borrows
    where borrowdate is not null and member_id in (select id from members)
),
cohorts as (select cohort_month, count(distinct member_id) as cohort_size from loans group by cohort_month)
select cohort_month, date_diff('month', cohort_month, borrowdate::date)::int as months_later,
       count(distinct member_id) as active_members, active_members / cohort_size as retention
from loans
join cohorts using (cohort_month)
group by cohort_month, months_later, cohort_size
