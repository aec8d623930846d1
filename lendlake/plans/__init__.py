"""Batch jobs that apply the lending rules to the stored tables and publish the result."""

from lendlake.plans.archive import archive_settled_loans
from lendlake.plans.checkout import check_out, check_out_all_or_nothing, screen_loans
from lendlake.plans.day_end import daily_close, member_notices
from lendlake.plans.facts import publish_loan_facts
from lendlake.plans.receipts import record_payments
from lendlake.plans.report_run import run_all_reports
from lendlake.plans.reservations import (
    add_reservations,
    fulfil_reservations,
    remove_served_reservations,
)
from lendlake.plans.returns import record_returns, record_returns_all_or_nothing
from lendlake.plans.revenue import monthly_revenue_refresh
from lendlake.plans.slips import (
    return_by_book,
    return_by_copy,
    return_by_member_and_copy,
)
from lendlake.plans.storage import load_tables, save_tables
from lendlake.plans.upkeep import (
    bill_late_returns,
    mark_copies_in,
    mark_copies_out,
    stamp_serials,
)

__all__ = [
    "add_reservations",
    "archive_settled_loans",
    "bill_late_returns",
    "check_out",
    "check_out_all_or_nothing",
    "daily_close",
    "fulfil_reservations",
    "load_tables",
    "mark_copies_in",
    "mark_copies_out",
    "member_notices",
    "monthly_revenue_refresh",
    "publish_loan_facts",
    "record_payments",
    "record_returns",
    "record_returns_all_or_nothing",
    "remove_served_reservations",
    "return_by_book",
    "return_by_copy",
    "return_by_member_and_copy",
    "run_all_reports",
    "save_tables",
    "screen_loans",
    "stamp_serials",
]
