-- The reservations on all editions of a title.
with editions as (from books where lower(rtrim(title, ' ')) = 'practical quorvelling')
select title, fullname, reservationdate
from reserves
join editions on editions.id = book_id
join members on members.id = member_id
