-- The loans that pair the returned copies of each book with its waiting members, in order.
with returned as (
    select borrow_id, borrows.copy_id, scans.actualreturndate as back
    from loan_returns as scans
    join borrows on borrows.id = borrow_id
    where scans.actualreturndate is not null
),
supply as (
    select copy_id, book_id, serialnumber,
           row_number() over (partition by book_id order by min(back), copy_id) as place
    from returned
    join bookcopies on bookcopies.id = copy_id
    group by copy_id, book_id, serialnumber
),
still_overdue as (
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
      and id not in (select borrow_id from returned)
),
first_reservations as (
    from reserves
    anti join still_overdue using (member_id)
    where member_id in (select id from members) and exists (from librarians)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
),
demand as (
    select book_id, member_id,
           row_number() over (partition by book_id order by reservationdate nulls first, id) as place
    from first_reservations
)
select copy_id, book_id, member_id,
       (select greatest(max(id), 0) from borrows) + row_number() over (order by copy_id) as borrow_id,
       (select min(id) from librarians) as employee_id,
       timestamp '2025-04-15 12:00:00' as borrowdate,
       timestamp '2025-04-29 12:00:00' as expectedreturndate,
       serialnumber
from supply
join demand using (book_id, place)
