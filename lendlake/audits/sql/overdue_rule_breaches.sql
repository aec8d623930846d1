-- Loans set against every earlier loan of their member that was past due and not back when they began.
select begun.id as borrow_id, member_id, begun.employee_id, begun.borrowdate, count(*) as overdue_loans
from borrows as begun
join borrows as held using (member_id)
where held.borrowdate < begun.borrowdate
  and held.expectedreturndate < begun.borrowdate
  and (held.actualreturndate is null or held.actualreturndate > begun.borrowdate)
group by all
