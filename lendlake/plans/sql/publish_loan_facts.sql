-- Every loan with its book, member, librarian, state and bills.
with bills as (
    select borrowingid, count(*) as bills,
           sum(totalamount) filter (status = 1) as paid, sum(totalamount) filter (status = 0) as unpaid
    from payments
    group by borrowingid
)
select borrows.id as borrow_id, member_id, copy_id, employee_id, borrowdate, expectedreturndate, actualreturndate,
       date_trunc('month', borrowdate)::date as loan_month, book_id, title, categories.name as category_name,
       membershiptype, city, librarians.fullname as librarian_name,
       case
           when actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00' then 'overdue'
           when actualreturndate is null then 'open'
           when actualreturndate > expectedreturndate then 'late'
           else 'returned'
       end as loan_state,
       case when loan_state in ('overdue', 'late')
           then date_diff('day', expectedreturndate::date, coalesce(actualreturndate::date, date '2025-04-15'))
       end as days_late,
       coalesce(bills, 0) as payment_count,
       coalesce(paid, 0)::decimal(38, 2) as paid_total,
       coalesce(unpaid, 0)::decimal(38, 2) as unpaid_total
from borrows
left join bookcopies on bookcopies.id = copy_id
left join books on books.id = book_id
left join categories on categories.id = category_id
left join members on members.id = member_id
left join addresses on addresses.id = address_id
left join librarians on librarians.id = employee_id
left join bills on borrowingid = borrows.id
