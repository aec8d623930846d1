-- Categories that no book names.
select categories.id, name
from categories
anti join books on category_id = categories.id
