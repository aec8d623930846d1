-- All loans, with the serial number of their copy where that is known.
select borrows.* replace (
    if(bookcopies.id is null, borrows.serialnumber, bookcopies.serialnumber) as serialnumber
)
from borrows
left join bookcopies on bookcopies.id = copy_id
