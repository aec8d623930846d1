-- Each reserved title once, under its smallest spelling.
select min(title) as title
from books
where id in (select book_id from reserves)
group by lower(rtrim(books.title, ' '))
