-- What each member has paid.
with paid as (from payments where status = 1)
select members.id, fullname, email, sum(totalamount) as total_paid
from paid
join borrows on borrows.id = borrowingid
join members on members.id = member_id
group by all
order by total_paid desc nulls last
