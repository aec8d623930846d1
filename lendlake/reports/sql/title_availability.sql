-- Every copy of all editions of a title.
with editions as (from books where lower(rtrim(title, ' ')) = 'the lanterns of veskarra')
select title, serialnumber, availability
from bookcopies
join editions on editions.id = book_id
