-- One member's loans, with the serial numbers of the copies.
with history as (from borrows where member_id = 1027)
select fullname, title, bookcopies.serialnumber, borrowdate, expectedreturndate, actualreturndate
from history
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
