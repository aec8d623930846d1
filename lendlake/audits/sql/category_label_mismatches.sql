-- Books whose label is no spelling of their category's name, or that have only one of the two.
select books.id as book_id, title, category_id, category as "label", name as category_name,
       case when category is null then 'no_label' when name is null then 'no_category_name' else 'different' end
           as fault
from books
left join categories on categories.id = category_id
where lower(rtrim(category, ' ')) is distinct from lower(rtrim(name, ' '))
