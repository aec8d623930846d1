-- Books with no loan begun in the six months before the clock, or later.
with in_demand as (
    select book_id
    from borrows
    join bookcopies on bookcopies.id = copy_id
    where borrowdate >= timestamp '2024-10-15 12:00:00'
)
select books.*
from books
anti join in_demand on book_id = books.id
