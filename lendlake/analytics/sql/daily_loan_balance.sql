-- For every day, a fresh count of the loans that started, ended, were open and were overdue.
with loans as (
    select borrowdate::date as starts, expectedreturndate::date as due, actualreturndate::date as ends
    from borrows
    where borrowdate is not null and (actualreturndate is null or actualreturndate >= borrowdate)
),
calendar as (
    select unnest(generate_series(min(starts), date '2025-04-15', interval 1 day))::date as calendar_day
    from loans
)
select calendar_day,
       count(*) filter (starts = calendar_day) as started,
       count(*) filter (ends = calendar_day) as returned,
       count(*) filter (ends is null or ends > calendar_day) as open_loans,
       count(*) filter ((ends is null or ends > calendar_day) and due <= calendar_day) as overdue_loans
from calendar
join loans on starts <= calendar_day
group by calendar_day
