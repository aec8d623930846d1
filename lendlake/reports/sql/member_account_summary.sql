-- Profile, loans and unpaid bills of every member.
select members.id as member_id, fullname, email, membershiptype, dateofregistration,
       if(members.status = 1, 'Active', 'Inactive') as member_status,
       count(distinct borrows.id) as total_borrows,
       count(distinct borrows.id) filter (actualreturndate is null) as current_borrows,
       count(paymentid) as unpaid_payments,
       sum(totalamount) as outstanding_balance
from members
left join borrows on borrows.member_id = members.id
left join payments on borrowingid = borrows.id and payments.status = 0
group by all
