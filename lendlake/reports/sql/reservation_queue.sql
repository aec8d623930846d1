-- The waiting list of one book.
with queue as (from reserves where book_id = 105)
select fullname, queue.id, book_id, member_id, reservationdate
from queue
join members on members.id = member_id
order by reservationdate nulls first
