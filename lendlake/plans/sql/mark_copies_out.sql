-- All copies, with the requested ones out.
select * replace (if(id in (select copy_id from loan_requests), 0, availability) as availability)
from bookcopies
