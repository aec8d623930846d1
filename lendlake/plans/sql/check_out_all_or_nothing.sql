-- The outcome of each batch of requests, which one bad request fails.
with judged as (
    select distinct request_id, batch_id,
           member_id in (select member_id
                         from borrows
                         where actualreturndate is null
                           and expectedreturndate < timestamp '2025-04-15 12:00:00') as is_blocked,
           (member_id in (select id from members)
            and copy_id in (select id from bookcopies)
            and (employee_id is null or employee_id in (select id from librarians))) is not true as is_invalid
    from loan_requests
)
select batch_id,
       count(*) as requests,
       count(*) filter (is_blocked) as blocked_requests,
       count(*) filter (is_invalid) as invalid_requests,
       if(blocked_requests > 0, 'blocked', if(invalid_requests > 0, 'invalid', 'stored')) as outcome,
       if(outcome = 'blocked', 50002, null) as error_code,
       if(outcome = 'stored', requests, 0) as loans_added
from judged
group by batch_id
