-- Every late return fined afresh under each of the usual proposals.
with proposals(fine_per_day, grace_days, cap) as (
    values (5.00, 0, null), (5.00, 1, null), (5.00, 3, null), (5.00, 0, 50.00), (2.50, 0, null), (2.50, 3, 25.00)
),
fines as (
    select proposals.*,
           least(greatest(actualreturndate::date - expectedreturndate::date - grace_days, 0) * fine_per_day, cap)
               as fine
    from proposals
    join borrows on actualreturndate > expectedreturndate
)
select fine_per_day::decimal(18, 2) as fine_per_day, grace_days, cap::decimal(18, 2) as cap,
       count(*) filter (fine > 0) as fined_loans, sum(fine) as total_fines
from fines
group by all
