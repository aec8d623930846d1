-- Pairs of books with at least three common readers, found by pairing up everything that each member read.
with readings as (
    select member_id, book_id, count(*) over (partition by book_id) as readers
    from borrows
    join bookcopies on bookcopies.id = copy_id
    join books on books.id = book_id
    where member_id is not null
    group by member_id, book_id
)
select one.book_id as first_book_id, other.book_id as second_book_id, count(*) as common_readers,
       common_readers / (one.readers + other.readers - common_readers) as similarity
from readings as one
join readings as other using (member_id)
where one.book_id < other.book_id
group by one.book_id, other.book_id, one.readers, other.readers
having common_readers >= 3
