-- Copies whose serial number is on another copy too.
select id as copy_id, book_id, serialnumber, min(id) over alike as first_copy_id, count(*) over alike as copies
from bookcopies
where rtrim(serialnumber, ' ') <> ''
window alike as (partition by lower(rtrim(serialnumber, ' ')))
qualify copies > 1
