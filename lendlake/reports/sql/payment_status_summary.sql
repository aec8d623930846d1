-- Bills per stored status, labelled afterwards.
with totals as (
    select status, count(*) as payment_count, sum(totalamount) as total_amount from payments group by status
)
select if(status = 1, 'Paid', 'Unpaid') as payment_status, payment_count, total_amount from totals
