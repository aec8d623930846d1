-- The number of categories.
select count(*) as total_categories from categories
