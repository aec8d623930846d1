-- Violations of each primary key, required column and foreign key.
with columns_checked(table_name, column_name, parent, checks, cells) as (
    select 'categories', 'id', null, ['not_null', 'unique'], list(id) from categories
    union all select 'librarians', 'id', null, ['not_null', 'unique'], list(id) from librarians
    union all select 'books', 'id', null, ['not_null', 'unique'], list(id) from books
    union all select 'books', 'category_id', 'categories', ['reference'], list(category_id) from books
    union all select 'bookcopies', 'id', null, ['not_null', 'unique'], list(id) from bookcopies
    union all select 'bookcopies', 'book_id', 'books', ['not_null', 'reference'], list(book_id) from bookcopies
    union all select 'addresses', 'id', null, ['not_null', 'unique'], list(id) from addresses
    union all select 'members', 'id', null, ['not_null', 'unique'], list(id) from members
    union all select 'members', 'address_id', 'addresses', ['reference'], list(address_id) from members
    union all select 'borrows', 'id', null, ['not_null', 'unique'], list(id) from borrows
    union all select 'borrows', 'member_id', 'members', ['not_null', 'reference'], list(member_id) from borrows
    union all select 'borrows', 'copy_id', 'bookcopies', ['not_null', 'reference'], list(copy_id) from borrows
    union all select 'borrows', 'employee_id', 'librarians', ['reference'], list(employee_id) from borrows
    union all select 'reserves', 'id', null, ['not_null', 'unique'], list(id) from reserves
    union all select 'reserves', 'book_id', 'books', ['not_null', 'reference'], list(book_id) from reserves
    union all select 'reserves', 'member_id', 'members', ['not_null', 'reference'], list(member_id) from reserves
    union all select 'payments', 'paymentid', null, ['not_null', 'unique'], list(paymentid) from payments
    union all select 'payments', 'borrowingid', 'borrows', ['not_null', 'reference'], list(borrowingid) from payments
    union all select 'payments', 'employeeid', 'librarians', ['reference'], list(employeeid) from payments
),
cells as (select table_name, column_name, parent, unnest(cells) as cell from columns_checked),
counts as (
    select table_name, column_name,
           count(*) - count(cell) as empty,
           count(cell) - count(distinct cell) as repeats,
           count(cell) filter (not exists (from cells as ids
                                           where ids.table_name = cells.parent
                                             and ids.parent is null
                                             and ids.cell = cells.cell)) as orphans
    from cells
    group by table_name, column_name
)
select table_name, column_name, check_name,
       coalesce(case check_name when 'not_null' then empty when 'unique' then repeats else orphans end, 0)
           as violations
from (select table_name, column_name, unnest(checks) as check_name from columns_checked)
left join counts using (table_name, column_name)
