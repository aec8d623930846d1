-- Every member's group: all accounts that can be reached through shared contact details.
with recursive details as (
    select id, (lower(rtrim(email, ' ')), null::bigint) as detail from members where rtrim(email, ' ') <> ''
    union all
    select id, (lower(rtrim(fullname, ' ')), address_id)
    from members
    where rtrim(fullname, ' ') <> '' and address_id is not null
),
links as (
    select one.id as member_id, other.id as linked_id from details as one join details as other using (detail)
),
reachable as (
    select id as member_id, id as origin from members
    union
    select linked_id, origin from reachable join links using (member_id) where origin < linked_id
),
grouped as (
    select member_id, min(origin) as group_id,
           (select count(*)
            from borrows
            where borrows.member_id = reachable.member_id
              and actualreturndate is null
              and expectedreturndate < timestamp '2025-04-15 12:00:00') as overdue
    from reachable
    group by member_id
)
select member_id, group_id, count(*) over (partition by group_id) as group_size,
       (sum(overdue) over (partition by group_id))::bigint as group_overdue_loans
from grouped
