-- The loans and bills that passed through each librarian.
select id as librarian_id, fullname, issued.*, handled.*
from librarians,
lateral (
    select count(*) as loans_issued, count(distinct member_id) as members_served,
           count(*) filter (actualreturndate > expectedreturndate) as late_returns
    from borrows
    where employee_id = librarians.id
) as issued,
lateral (
    select count(*) as payments_handled,
           coalesce(sum(totalamount) filter (status = 1), 0) as collected,
           coalesce(sum(totalamount) filter (status = 0), 0) as outstanding
    from payments
    where employeeid = librarians.id
) as handled
