-- Each scanned loan with its bill, the member who gets its copy next, and the copy's flag.
with returned as (
    select borrow_id, borrows.copy_id, borrowdate, expectedreturndate, min(scans.actualreturndate) as back
    from loan_returns as scans
    join borrows on borrows.id = borrow_id
    where scans.actualreturndate is not null
    group by all
),
supply as (
    select copy_id, book_id, row_number() over (partition by book_id order by min(back), copy_id) as place
    from returned
    join bookcopies on bookcopies.id = copy_id
    group by copy_id, book_id
),
still_overdue as (
    from borrows
    where actualreturndate is null and expectedreturndate < timestamp '2025-04-15 12:00:00'
      and id not in (select borrow_id from returned)
),
first_reservations as (
    from reserves
    anti join still_overdue using (member_id)
    where member_id in (select id from members) and exists (from librarians)
    qualify row_number() over (partition by book_id, member_id order by reservationdate nulls first, id) = 1
),
demand as (
    select book_id, member_id,
           row_number() over (partition by book_id order by reservationdate nulls first, id) as place
    from first_reservations
)
select borrow_id, copy_id, back as actualreturndate,
       (back > expectedreturndate and books.id is not null and borrowingid is null) is true as billed,
       if(billed,
          priceperday * (back::date - borrowdate::date) + 5.00 * (back::date - expectedreturndate::date),
          null)::decimal(18, 2) as totalamount,
       member_id as next_member_id,
       case when member_id is not null then 0 when supply.place is not null then 1 end as availability
from returned
left join supply using (copy_id)
left join demand using (book_id, place)
left join books on books.id = supply.book_id
left join (select distinct borrowingid from payments) on borrowingid = borrow_id
