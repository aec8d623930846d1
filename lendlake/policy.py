"""Lending policy constants and the status codes used in the stored tables."""

from decimal import Decimal

# Lending terms.
LOAN_DAYS = 14
FINE_PER_DAY = Decimal("5.00")
LATE_RETURN_NOTE = "Late return"
OVERDUE_ERROR_CODE = 50002

# Report time windows and thresholds.
REMINDER_DAYS = 7
IDLE_MONTHS = 6
HIGH_FINE_THRESHOLD = Decimal("10.00")

# Values of bookcopies.availability.
CHECKED_OUT = 0
ON_SHELF = 1

# Values of payments.status.
UNPAID = 0
PAID = 1

# Value of members.status for an active account.
ACTIVE = 1

# Values of desk_events.kind.
RESERVE = "reserve"
RETURN = "return"
CHECKOUT = "checkout"
EVENT_KINDS = (CHECKOUT, RETURN, RESERVE)
