-- The ten most borrowed books of each category in each year.
with counts as (
    select category_id, year(borrowdate) as "year", name as category_name, book_id, title,
           count(*) as borrow_count
    from borrows
    join bookcopies on bookcopies.id = copy_id
    join books on books.id = book_id
    join categories on categories.id = category_id
    where borrowdate is not null
    group by all
)
select category_id, "year",
       (row_number() over (partition by category_id, "year" order by borrow_count desc, book_id))::int as place,
       category_name, book_id, title, borrow_count
from counts
qualify place <= 10
