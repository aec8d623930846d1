-- Deliveries of the desk feed per day of first arrival.
with deliveries as (
    select *, epoch_us(received_ts) - epoch_us(ts) as delay,
           ts is not null and case kind
               when 'reserve' then member_id in (select id from members) and book_id in (select id from books)
               when 'return' then copy_id in (select id from bookcopies)
               when 'checkout' then member_id in (select id from members) and copy_id in (select id from bookcopies)
           end as is_valid
    from desk_events
)
select received_ts::date as arrival_day,
       count(distinct event_id) as events,
       count(*) - count(distinct event_id) as redeliveries,
       count(distinct event_id) filter (is_valid is not true) as unusable,
       count(distinct event_id) filter (ts is null) as undated,
       count(distinct event_id) filter (coalesce(kind, '') not in ('checkout', 'return', 'reserve')) as unknown_kind,
       count(distinct event_id) filter (received_ts > ts + interval 60 minute) as late,
       max(delay) / 60000000 as longest_delay_minutes
from deliveries
group by arrival_day
