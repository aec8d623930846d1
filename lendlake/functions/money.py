"""Column expressions for exact decimal amounts and payment status."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lendlake import policy

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_amount(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return coalesce(amount, lit(0).cast(TOTAL_TYPE))


def compute_fine(days: Column, fine_per_day: Decimal) -> Column:
    """Compute the fine for the given number of late days."""
    return (days * lit(fine_per_day)).cast(AMOUNT_TYPE)


def is_paid() -> Column:
    """Return whether a bill is paid."""
    return col("status") == policy.PAID


def is_unpaid() -> Column:
    """Return whether a bill is unpaid. A bill with a null status is neither paid nor unpaid."""
    return col("status") == policy.UNPAID


def payment_label() -> Column:
    """Return the display label for a bill: 'Paid' if it is paid, otherwise 'Unpaid', including for a null status."""
    return when(is_paid(), "Paid").otherwise("Unpaid")
