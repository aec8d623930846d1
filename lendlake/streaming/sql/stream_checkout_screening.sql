-- Each live checkout with the stored loans that its member had overdue and not yet returned at that time.
with checkouts as (
    select distinct event_id, member_id, ts
    from desk_events
    where kind = 'checkout' and member_id is not null and ts is not null
),
held as (
    select member_id, expectedreturndate as due,
           (select min(ts) from desk_events where kind = 'return' and borrow_id = id) as back
    from borrows
    where actualreturndate is null
)
select checkouts.*, count(due) as overdue_loans, overdue_loans = 0 as accepted
from checkouts
left join held on held.member_id = checkouts.member_id and due < ts and (back is null or back > ts)
group by event_id, checkouts.member_id, ts
