-- Rental fees collected.
select sum(amount) filter (status = 1) as total_borrowing_revenue from payments
