-- The waiting list of one book as names and dates.
with queue as (from reserves where book_id = 101)
select fullname, reservationdate
from queue
join members on members.id = member_id
order by reservationdate nulls first
