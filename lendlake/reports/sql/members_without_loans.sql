-- Members whom no loan names.
select members.*
from members
anti join borrows on member_id = members.id
