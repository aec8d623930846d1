-- The copies of a title that are flagged as on the shelf.
with editions as (from books where lower(rtrim(title, ' ')) = 'the lanterns of veskarra')
select book_id as id, title, serialnumber, availability
from bookcopies
join editions on editions.id = book_id
where availability = 1
