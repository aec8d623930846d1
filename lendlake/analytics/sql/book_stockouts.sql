-- A fresh count of each book's open loans in every period between two of its loans' starts or ends.
with stock as (
    select book_id, count(*) as copies from bookcopies where book_id in (select id from books) group by book_id
),
spans as (
    select book_id, greatest(borrowdate, timestamp '2024-10-15 12:00:00') as starts,
           least(actualreturndate, timestamp '2025-04-15 12:00:00') as ends
    from borrows
    join bookcopies on bookcopies.id = copy_id
    where borrowdate is not null and starts < ends
),
periods as (
    select book_id, begins, lead(begins) over (partition by book_id order by begins) as finishes,
           (select count(*)
            from spans
            where spans.book_id = moments.book_id and starts <= begins and begins < ends) as loans
    from (select book_id, starts as begins from spans union select book_id, ends from spans) as moments
)
select book_id, copies, coalesce(max(loans), 0) as peak_loans,
       coalesce(sum(epoch_us(finishes) - epoch_us(begins)) filter (loans >= copies), 0) / 86400000000
           as days_out_of_stock
from stock
left join periods using (book_id)
group by book_id, copies
