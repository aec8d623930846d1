-- The time that each loan adds to what the earlier loans of its copy cover, within the six months.
with spans as (
    select id, copy_id, greatest(borrowdate, timestamp '2024-10-15 12:00:00') as starts,
           least(actualreturndate, timestamp '2025-04-15 12:00:00') as ends
    from borrows
    where borrowdate is not null and starts < ends
),
parts as (
    select copy_id, epoch_us(ends) - epoch_us(greatest(starts, max(ends) over earlier)) as uncovered
    from spans
    window earlier as (partition by copy_id order by starts, id rows between unbounded preceding and 1 preceding)
)
select id as copy_id, book_id, sum(greatest(uncovered, 0)) / 86400000000 as days_on_loan
from bookcopies
left join parts on parts.copy_id = id
group by id, book_id
