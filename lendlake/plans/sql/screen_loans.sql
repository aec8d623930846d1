-- Each request with the overdue loans that its member holds.
with overdue as (
    select id, member_id
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
)
select request_id, member_id, copy_id, count(distinct id) as overdue_loans, overdue_loans = 0 as accepted
from loan_requests
left join overdue using (member_id)
group by request_id, member_id, copy_id
