-- Fines collected.
select sum(fineamount) filter (status = 1) as total_fine_revenue from payments
