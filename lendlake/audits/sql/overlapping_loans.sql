-- Pairs of loans of one copy that share some time.
with spans as (
    select id, copy_id, borrowdate as starts,
           coalesce(actualreturndate, timestamp '2025-04-15 12:00:00') as ends
    from borrows
    where borrowdate is not null
)
select one.id as first_borrow_id, other.id as second_borrow_id, copy_id,
       greatest(one.starts, other.starts) as overlap_start, least(one.ends, other.ends) as overlap_end
from spans as one
join spans as other using (copy_id)
where one.id < other.id and overlap_start < overlap_end
