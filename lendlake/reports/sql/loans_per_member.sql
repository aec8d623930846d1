-- Loans per member name, over all its spellings.
select min(fullname) as fullname, count(*) as books_borrowed
from borrows
join members on members.id = member_id
group by lower(rtrim(members.fullname, ' '))
order by books_borrowed desc
