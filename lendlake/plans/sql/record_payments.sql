-- The outcome of each receipt. An open bill is settled by the first receipt over its exact total.
with receipts as (select distinct receipt_id, paymentid, amount from payment_receipts)
select receipt_id, receipts.paymentid, receipts.amount,
       case
           when payments.paymentid is null then 'unknown_bill'
           when status = 1 then 'already_paid'
           when (receipts.amount = totalamount) is not true then 'wrong_amount'
           when receipt_id > min(receipt_id) over (partition by receipts.paymentid, receipts.amount) then 'already_paid'
           else 'paid'
       end as outcome
from receipts
left join payments on payments.paymentid = receipts.paymentid
