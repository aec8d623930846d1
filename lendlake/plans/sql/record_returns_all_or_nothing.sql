-- The returned copies that would go to a member who is still overdue, if nobody is passed over.
with returned as (
    select borrow_id, borrows.copy_id, scans.actualreturndate as back
    from loan_returns as scans
    join borrows on borrows.id = borrow_id
    where scans.actualreturndate is not null
),
supply as (
    select copy_id, book_id, row_number() over (partition by book_id order by min(back), copy_id) as place
    from returned
    join bookcopies on bookcopies.id = copy_id
    group by copy_id, book_id
),
first_reservations as (
    from reserves
    where member_id in (select id from members) and exists (from librarians)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
),
demand as (
    select book_id, member_id,
           row_number() over (partition by book_id order by reservationdate nulls first, id) as place
    from first_reservations
),
still_overdue as (
    select member_id, count(*) as overdue_loans
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
      and id not in (select borrow_id from returned)
    group by member_id
)
select copy_id, book_id, member_id, overdue_loans, 50002 as error_code
from supply
join demand using (book_id, place)
join still_overdue using (member_id)
