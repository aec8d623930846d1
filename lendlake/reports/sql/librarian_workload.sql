-- Loans issued per librarian name, over all its spellings.
select min(fullname) as fullname, count(*) as borrowings_handled
from borrows
join librarians on librarians.id = employee_id
group by lower(rtrim(librarians.fullname, ' '))
order by borrowings_handled desc
