-- Open loans that fall due in the week from the clock, both ends included.
with due as (
    from borrows
    where actualreturndate is null
      and expectedreturndate between timestamp '2025-04-15 12:00:00' and timestamp '2025-04-22 12:00:00'
)
select fullname as member_name, email, title, borrowdate, expectedreturndate,
       expectedreturndate::date - date '2025-04-15' as days_remaining
from due
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
order by expectedreturndate
