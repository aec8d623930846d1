-- One member's loans as titles and dates.
with history as (from borrows where member_id = 1030)
select fullname, title, borrowdate, expectedreturndate, actualreturndate
from history
join members on members.id = member_id
join bookcopies on bookcopies.id = copy_id
join books on books.id = book_id
