-- The stored reservations, and the first sound event for each id that is still free.
select *, false as is_new from reserves
union all
select reserve_id, book_id, member_id, ts, true
from desk_events
where kind = 'reserve'
  and reserve_id is not null
  and reserve_id not in (select id from reserves)
  and book_id in (select id from books)
  and member_id in (select id from members)
qualify row_number() over (partition by reserve_id order by event_id) = 1
