-- Members who registered in the clock's calendar year.
select * from members where year(dateofregistration) = 2025
