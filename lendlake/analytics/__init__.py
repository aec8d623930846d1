"""Library-wide planning metrics: demand, wait times, late returns and finances."""

from lendlake.analytics.demand import (
    acquisition_demand,
    approx_distinct_borrowers,
    approx_popular_books,
    books_borrowed_together,
    top_books_per_category,
)
from lendlake.analytics.fines import approx_fine_percentiles, fine_policy_scenarios
from lendlake.analytics.lateness import daily_loan_balance, late_return_patterns
from lendlake.analytics.ledgers import librarian_activity, receivables_aging
from lendlake.analytics.recovery import overdue_recovery_curve
from lendlake.analytics.retention import member_retention
from lendlake.analytics.shelves import book_stockouts, copy_utilisation
from lendlake.analytics.waiting import (
    reservation_positions,
    reservation_wait_schedule,
    shelf_pull_list,
)

__all__ = [
    "acquisition_demand",
    "approx_distinct_borrowers",
    "approx_fine_percentiles",
    "approx_popular_books",
    "book_stockouts",
    "books_borrowed_together",
    "copy_utilisation",
    "daily_loan_balance",
    "fine_policy_scenarios",
    "late_return_patterns",
    "librarian_activity",
    "member_retention",
    "overdue_recovery_curve",
    "receivables_aging",
    "reservation_positions",
    "reservation_wait_schedule",
    "shelf_pull_list",
    "top_books_per_category",
]
