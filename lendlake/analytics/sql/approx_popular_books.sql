-- The books with at least 0.02% of all loans.
select book_id, count(*) as estimated_loans, (sum(count(*)) over ())::bigint as total_loans
from borrows
join bookcopies on bookcopies.id = copy_id
where book_id is not null
group by book_id
qualify estimated_loans >= 0.0002 * total_loans
