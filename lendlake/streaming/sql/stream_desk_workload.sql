-- Distinct events of each kind per librarian and clock hour.
select employee_id, date_trunc('hour', ts) as hour_start,
       count(distinct event_id) filter (kind = 'checkout') as checkout_count,
       count(distinct event_id) filter (kind = 'return') as return_count,
       count(distinct event_id) filter (kind = 'reserve') as reserve_count
from desk_events
where kind in ('checkout', 'return', 'reserve') and ts is not null
group by all
