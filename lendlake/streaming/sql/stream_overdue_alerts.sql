-- The live checkouts that fell due before the feed ends and were not back in time.
with checkouts as (
    select distinct event_id, member_id, copy_id, expectedreturndate,
           (select min(later.ts)
            from desk_events as later
            where later.kind = 'return' and later.copy_id = lent.copy_id and later.ts > lent.ts) as returned_at
    from desk_events as lent
    where kind = 'checkout' and ts is not null and copy_id is not null
)
select *
from checkouts
where expectedreturndate < (select max(ts) from desk_events)
  and (returned_at is null or returned_at > expectedreturndate)
