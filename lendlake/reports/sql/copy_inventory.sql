-- Every copy of a known book.
select title, serialnumber, availability
from bookcopies
join books on books.id = book_id
