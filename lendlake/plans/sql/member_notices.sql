-- The members who have a loan due within a week, an overdue loan or a debt.
with open_loans as (
    select member_id, expectedreturndate as due from borrows where actualreturndate is null
),
upcoming as (
    select member_id, count(*) as loans, min(due) as next_due
    from open_loans
    where due between timestamp '2025-04-15 12:00:00' and timestamp '2025-04-22 12:00:00'
    group by member_id
),
overdue as (
    select member_id, count(*) as loans, sum(5.00 * (date '2025-04-15' - due::date)) as fine
    from open_loans
    where due < timestamp '2025-04-15 12:00:00'
    group by member_id
),
debts as (
    select member_id, sum(totalamount) as debt
    from payments
    join borrows on borrows.id = borrowingid
    where status = 0
    group by member_id
)
select member_id, fullname, email, coalesce(upcoming.loans, 0) as due_soon_loans, next_due,
       coalesce(overdue.loans, 0) as overdue_loans, coalesce(fine, 0) as estimated_fine,
       coalesce(debt, 0) as unpaid_total
from (select id as member_id, fullname, email from members)
left join upcoming using (member_id)
left join overdue using (member_id)
left join debts using (member_id)
where due_soon_loans > 0 or overdue_loans > 0 or unpaid_total > 0
