-- Contact details of the members with one name.
with namesakes as (from members where lower(rtrim(fullname, ' ')) = 'orvane teskerill')
select namesakes.id, fullname, email, street, city
from namesakes
join addresses on addresses.id = address_id
