-- Copies on the shelf per category name, without the categories whose whole stock is out.
with stock as (
    select category_id,
           (select count(*) from bookcopies where book_id = books.id) as copies,
           (select count(*) from bookcopies where book_id = books.id and availability = 1) as on_shelf
    from books
),
listed as (
    select name, (select coalesce(sum(on_shelf), 0) from stock where category_id = categories.id) as on_shelf
    from categories
    where not exists (from stock where category_id = categories.id)
       or exists (from stock where category_id = categories.id and (copies = 0 or stock.on_shelf > 0))
)
select min(name) as category_name, sum(on_shelf)::bigint as available_copies
from listed
group by lower(rtrim(name, ' '))
order by available_copies desc
