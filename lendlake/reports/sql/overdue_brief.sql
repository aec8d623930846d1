-- Title, member and age of each overdue loan.
with overdue as (
    select member_id, copy_id, date '2025-04-15' - expectedreturndate::date as days_overdue
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
)
select title, fullname, days_overdue
from overdue
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
