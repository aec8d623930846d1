-- Every waiting member's place in the queue of each book.
with first_reservations as (
    select book_id, member_id, id as reserve_id, reservationdate,
           count(*) over (partition by book_id, member_id) as reservations
    from reserves
    where book_id is not null and member_id in (select id from members)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
)
select *,
       row_number() over (partition by book_id order by reservationdate nulls first, reserve_id)
           as queue_position,
       count(*) over (partition by book_id) as queue_length
from first_reservations
