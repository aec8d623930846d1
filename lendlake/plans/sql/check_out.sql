-- The outcome of each request. Those that are lent take the next ids in order of request.
with judged as (
    select distinct * exclude (serialnumber),
           case
               when member_id in (select member_id
                                  from borrows
                                  where actualreturndate is null
                                    and expectedreturndate < timestamp '2025-04-15 12:00:00') then 'blocked'
               when member_id in (select id from members)
                and copy_id in (select id from bookcopies)
                and (employee_id is null or employee_id in (select id from librarians)) then 'lent'
               else 'invalid'
           end as outcome
    from loan_requests
),
lent as (
    select request_id, serialnumber, 0 as availability,
           (select greatest(max(id), 0) from borrows) + row_number() over (order by request_id) as borrow_id
    from judged
    join bookcopies on bookcopies.id = copy_id
    where outcome = 'lent'
)
select request_id, outcome, borrow_id, member_id, copy_id, employee_id, borrowdate, expectedreturndate,
       serialnumber, availability
from judged
left join lent using (request_id)
