-- The books of every category with one name.
with wanted as (from categories where lower(rtrim(name, ' ')) = 'comedy')
select name as category_name, title
from books
join wanted on wanted.id = category_id
order by lower(rtrim(title, ' ')) nulls first
