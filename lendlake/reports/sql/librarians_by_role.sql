-- The staff in one role.
select * exclude (role) from librarians where lower(rtrim(role, ' ')) = 'senior librarian'
