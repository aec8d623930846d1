-- Overdue loans with the fine so far, and whether any bill names them.
with overdue as (
    select *, date '2025-04-15' - expectedreturndate::date as days_overdue,
           if(id in (select borrowingid from payments), 'Yes', 'No') as payment_created
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
)
select title, fullname as member_name, email, expectedreturndate, days_overdue,
       (5.00 * days_overdue)::decimal(18, 2) as estimated_fine, payment_created
from overdue
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
order by days_overdue desc
