-- Bills that repeat an earlier one for the same loan and amounts.
select paymentid,
       min(paymentid) over (partition by borrowingid, amount, fineamount, totalamount) as original_paymentid,
       borrowingid, totalamount, status
from payments
where borrowingid is not null
qualify paymentid > original_paymentid
