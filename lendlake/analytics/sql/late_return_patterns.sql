-- Lateness of returned loans by category and membership type, with all subtotals.
with returned as (
    select category_id, lower(rtrim(membershiptype, ' ')) as membership,
           actualreturndate > expectedreturndate as is_late,
           actualreturndate::date - expectedreturndate::date as days_late
    from borrows
    join members on members.id = member_id
    join bookcopies on bookcopies.id = copy_id
    join books on books.id = book_id
    where is_late is not null
)
select ['both', 'category', 'membership', 'all'][grouping(category_id, membership) + 1] as grain,
       category_id, membership,
       count(*) as returned_loans,
       count(*) filter (is_late) as late_loans,
       late_loans / returned_loans as late_share,
       sum(days_late) filter (is_late) / late_loans as avg_days_late
from returned
group by cube (category_id, membership)
having returned_loans > 0
