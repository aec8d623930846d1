-- The free copies of each book, paired in order with its waiting members who are not overdue.
with open_loans as (from borrows where actualreturndate is null),
supply as (
    select bookcopies.id as copy_id, book_id, bookcopies.serialnumber,
           row_number() over (partition by book_id order by bookcopies.id) as place
    from bookcopies
    anti join open_loans on open_loans.copy_id = bookcopies.id
    where availability = 1
),
overdue as (from open_loans where expectedreturndate < timestamp '2025-04-15 12:00:00'),
first_reservations as (
    from reserves
    anti join overdue using (member_id)
    where member_id in (select id from members)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
),
demand as (
    select *, row_number() over (partition by book_id order by reservationdate nulls first, id) as place
    from first_reservations
)
select copy_id, book_id, serialnumber, member_id, id as reserve_id, reservationdate
from supply
join demand using (book_id, place)
