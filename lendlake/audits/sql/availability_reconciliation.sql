-- The copies whose flag is not what their open loans imply.
with copies as (
    select id as copy_id, book_id, availability as stored_availability,
           (select count(*)
            from borrows
            where borrows.copy_id = bookcopies.id and actualreturndate is null) as open_loans
    from bookcopies
)
select copy_id, book_id, stored_availability, if(open_loans > 0, 0, 1) as derived_availability, open_loans
from copies
where stored_availability is distinct from derived_availability
