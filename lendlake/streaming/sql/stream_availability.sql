-- The flag after each copy's latest checkout or return.
select copy_id, if(kind = 'return', 1, 0) as availability, ts as last_ts, event_id as last_event_id
from desk_events
where kind in ('checkout', 'return') and copy_id is not null and ts is not null
qualify row_number() over (partition by copy_id order by ts desc, event_id desc) = 1
