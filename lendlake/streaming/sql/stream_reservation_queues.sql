-- Length and head of each queue, over the stored and the live reservations together.
with reservations as (
    select book_id, member_id, reservationdate from reserves
    union all
    select book_id, member_id, ts from desk_events where kind = 'reserve'
)
select book_id, count(distinct member_id) over (partition by book_id) as waiting_members,
       member_id as head_member_id, reservationdate as waiting_since
from reservations
where book_id is not null and member_id is not null
qualify row_number() over (partition by book_id order by reservationdate nulls first, member_id) = 1
