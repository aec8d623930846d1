-- Each recalled book with the head of its queue, who gets the lowest copy unless overdue on another book.
with loans as (
    select borrows.*, book_id from borrows left join bookcopies on bookcopies.id = copy_id
),
recalled as (
    select book_id, count(*) as loans_matched, min(copy_id) as lowest_copy
    from loans
    where book_id in (select book_id from loan_returns where borrow_id is null and copy_id is null)
    group by book_id
),
heads as (
    select book_id, member_id as next_member_id
    from reserves
    where member_id in (select id from members) and exists (from librarians)
    qualify row_number() over (partition by book_id order by reservationdate nulls first, id) = 1
),
judged as (
    select *,
           case
               when next_member_id is null then 'returned'
               when exists (from loans
                            where member_id = next_member_id
                              and loans.book_id is distinct from recalled.book_id
                              and actualreturndate is null
                              and expectedreturndate < timestamp '2025-04-15 12:00:00') then 'refused'
               else 'lent_on'
           end as outcome
    from recalled
    left join heads using (book_id)
)
select book_id, loans_matched, next_member_id, outcome,
       if(outcome = 'lent_on', lowest_copy, null) as lent_copy_id
from judged
