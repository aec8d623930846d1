-- The reservations that are left once the returned copies have served the front of each queue.
with returned as (
    from borrows where id in (select borrow_id from loan_returns where actualreturndate is not null)
),
supply as (
    select book_id, count(*) as copies from bookcopies where id in (select copy_id from returned) group by all
),
still_overdue as (
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
      and id not in (select id from returned)
),
first_reservations as (
    from reserves
    anti join still_overdue using (member_id)
    where member_id in (select id from members) and exists (from librarians)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
),
served as (
    select book_id, member_id
    from first_reservations
    join supply using (book_id)
    qualify row_number() over (partition by book_id order by reservationdate nulls first, id) <= copies
)
select reserves.*
from reserves
anti join served using (book_id, member_id)
