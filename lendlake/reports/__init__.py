"""Reports on loans, reservations, stock, people and payments. Each returns a lazy DataFrame and writes nothing."""

from lendlake.reports.circulation import (
    due_soon,
    late_returns,
    loans_by_librarian,
    member_loan_history,
    member_loan_history_brief,
    overdue_brief,
    overdue_loans,
)
from lendlake.reports.payments import (
    average_fine_by_category,
    borrowing_revenue,
    fine_revenue,
    high_fines,
    member_payment_history,
    members_with_unpaid,
    monthly_revenue,
    payment_status_summary,
    payments_by_librarian,
    top_paying_members,
    unpaid_payments,
)
from lendlake.reports.people import (
    librarian_workload,
    librarians_by_role,
    loans_per_member,
    member_account_summary,
    member_by_name,
    members_without_loans,
    new_members,
)
from lendlake.reports.reservations import (
    reservation_queue,
    reservation_queue_brief,
    reservations_by_title,
    reserved_titles,
)
from lendlake.reports.stock import (
    available_copies,
    available_copies_by_category,
    books_in_category,
    category_count,
    copy_inventory,
    empty_categories,
    idle_books,
    most_borrowed_titles,
    popular_categories,
    title_availability,
)

__all__ = [
    "available_copies",
    "available_copies_by_category",
    "average_fine_by_category",
    "books_in_category",
    "borrowing_revenue",
    "category_count",
    "copy_inventory",
    "due_soon",
    "empty_categories",
    "fine_revenue",
    "high_fines",
    "idle_books",
    "late_returns",
    "librarian_workload",
    "librarians_by_role",
    "loans_by_librarian",
    "loans_per_member",
    "member_account_summary",
    "member_by_name",
    "member_loan_history",
    "member_loan_history_brief",
    "member_payment_history",
    "members_with_unpaid",
    "members_without_loans",
    "monthly_revenue",
    "most_borrowed_titles",
    "new_members",
    "overdue_brief",
    "overdue_loans",
    "payment_status_summary",
    "payments_by_librarian",
    "popular_categories",
    "reservation_queue",
    "reservation_queue_brief",
    "reservations_by_title",
    "reserved_titles",
    "title_availability",
    "top_paying_members",
    "unpaid_payments",
]
