-- Control totals after moving the settled loans returned before 2025, with their bills, to the archive.
with settled as (
    select id
    from borrows
    where actualreturndate < timestamp '2025-01-01'
      and not exists (from payments where borrowingid = id and status is distinct from 1)
      and (exists (from payments where borrowingid = id) or (actualreturndate > expectedreturndate) is not true)
),
placed as (
    select 'borrows' as table_name, if(id in (from settled), 'archive', 'live') as store, id, null as amount
    from borrows
    union all
    select 'payments', if(borrowingid in (from settled), 'archive', 'live'), paymentid, totalamount from payments
)
select table_name, store, count(id) as row_count, coalesce(sum(id), 0)::decimal(38, 0) as id_sum,
       if(table_name = 'payments', coalesce(sum(amount), 0), null)::decimal(38, 2) as total_amount
from (values ('borrows', 'live'), ('borrows', 'archive'), ('payments', 'live'), ('payments', 'archive'))
    as stores(table_name, store)
left join placed using (table_name, store)
group by table_name, store
