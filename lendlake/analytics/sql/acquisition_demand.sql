-- Stock, loans and waiting members of every book.
with demand as (
    select books.id as book_id, title,
           count(distinct bookcopies.id) as copies,
           count(distinct bookcopies.id) filter (availability = 1) as available_copies,
           count(borrows.id) as total_loans,
           count(*) filter (borrowdate >= timestamp '2024-10-15 12:00:00') as recent_loans,
           max(borrowdate) as last_borrowed,
           (select count(distinct member_id)
            from reserves
            where reserves.book_id = books.id) as waiting_members
    from books
    left join bookcopies on bookcopies.book_id = books.id
    left join borrows on copy_id = bookcopies.id
    group by books.id, title
)
select *, waiting_members / nullif(copies, 0) as waiting_per_copy from demand
