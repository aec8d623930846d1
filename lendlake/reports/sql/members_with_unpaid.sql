-- Members with a positive unpaid total and a known address.
with debts as (
    select member_id, count(*) as unpaid_count, sum(totalamount) as total_unpaid
    from payments
    join borrows on borrows.id = borrowingid
    where status = 0
    group by member_id
)
select member_id as id, fullname, email, street, city, postalcode, unpaid_count, total_unpaid
from debts
join members on members.id = member_id
join addresses on addresses.id = address_id
where total_unpaid > 0
order by total_unpaid desc
