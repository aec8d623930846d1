-- All copies, with those of scanned loans on the shelf.
with returned as (
    from borrows where id in (select borrow_id from loan_returns where actualreturndate is not null)
)
select * replace (if(id in (select copy_id from returned), 1, availability) as availability)
from bookcopies
