-- Each copy named on a slip, with its loans and its flag before and after they are all returned.
with named as (
    select id as copy_id, book_id, availability,
           (select count(*) from borrows where borrows.copy_id = bookcopies.id) as loans_changed,
           (select count(*)
            from borrows
            where borrows.copy_id = bookcopies.id and actualreturndate is null) as loans_closed
    from bookcopies
    where id in (select copy_id from loan_returns where borrow_id is null and member_id is null)
),
still_overdue as (
    from borrows
    anti join named using (copy_id)
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
),
demand as (
    select book_id, count(distinct member_id) as waiting
    from reserves
    anti join still_overdue using (member_id)
    where member_id in (select id from members) and exists (from librarians)
    group by book_id
)
select copy_id, loans_changed, loans_closed, availability as availability_before,
       case
           when loans_changed = 0 then availability
           when row_number() over (partition by book_id, loans_changed = 0 order by copy_id) <= waiting then 0
           else 1
       end as availability_after
from named
left join demand using (book_id)
