"""Data quality checks that validate stored tables against key constraints and lending rules."""

from lendlake.audits.accounts import linked_member_accounts
from lendlake.audits.changes import table_changes
from lendlake.audits.entries import (
    category_label_mismatches,
    duplicate_bills,
    serial_number_conflicts,
)
from lendlake.audits.feed import desk_feed_health
from lendlake.audits.integrity import integrity_audit
from lendlake.audits.reconciliation import (
    availability_reconciliation,
    overdue_rule_breaches,
    overlapping_loans,
    payment_reconciliation,
)

__all__ = [
    "availability_reconciliation",
    "category_label_mismatches",
    "desk_feed_health",
    "duplicate_bills",
    "integrity_audit",
    "linked_member_accounts",
    "overdue_rule_breaches",
    "overlapping_loans",
    "payment_reconciliation",
    "serial_number_conflicts",
    "table_changes",
]
