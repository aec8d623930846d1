-- The n-th member of a queue gets the n-th time at which any copy of the book is free.
with first_reservations as (
    from reserves
    where book_id is not null and member_id in (select id from members)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
),
queues as (
    select book_id, member_id,
           row_number() over (partition by book_id order by reservationdate nulls first, id) as queue_position
    from first_reservations
),
copies as (
    select book_id, greatest(timestamp '2025-04-15 12:00:00', max(expectedreturndate)) as free_at
    from bookcopies
    left join borrows on copy_id = bookcopies.id and actualreturndate is null
    group by bookcopies.id, book_id
),
turns as (
    select book_id, free_at + to_days(14 * (queue_position - 1)::int) as expected_at
    from copies
    join queues using (book_id)
),
numbered_turns as (
    select *, row_number() over (partition by book_id order by expected_at) as queue_position from turns
)
select book_id, member_id, queue_position, expected_at, expected_at::date - date '2025-04-15' as wait_days
from queues
left join numbered_turns using (book_id, queue_position)
