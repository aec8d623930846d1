"""Column expressions for loan status and charges, defined over the ``borrows`` table."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, month, year

from lendlake.functions.clock import (
    TimestampLike,
    add_days,
    add_months,
    calendar_days_between,
    timestamp_lit,
)
from lendlake.functions.money import AMOUNT_TYPE, compute_fine


def is_open() -> Column:
    """Return whether the copy has not been returned yet."""
    return col("actualreturndate").isNull()


def is_overdue(as_of: TimestampLike) -> Column:
    """Return whether the loan is open and was due strictly before ``as_of``."""
    return is_open() & (col("expectedreturndate") < timestamp_lit(as_of))


def is_due_within(as_of: TimestampLike, days: int) -> Column:
    """Return whether the loan is open and due between ``as_of`` and ``days`` days later, inclusive."""
    as_of_ts = timestamp_lit(as_of)
    return is_open() & col("expectedreturndate").between(
        as_of_ts, add_days(as_of_ts, days)
    )


def is_recent(as_of: TimestampLike, months: int) -> Column:
    """Return whether the loan started no more than ``months`` months before ``as_of``."""
    return col("borrowdate") >= add_months(timestamp_lit(as_of), -months)


def is_returned_late() -> Column:
    """Return whether the copy was returned strictly after its due time, even if on the due date."""
    return col("actualreturndate") > col("expectedreturndate")


def days_late() -> Column:
    """Count calendar days from the due date to the return date."""
    return calendar_days_between("expectedreturndate", "actualreturndate")


def days_overdue(as_of: TimestampLike) -> Column:
    """Count calendar days from the due date to ``as_of``."""
    return calendar_days_between("expectedreturndate", timestamp_lit(as_of))


def return_year_month(
    return_date: Column | str = "actualreturndate",
) -> tuple[Column, Column]:
    """Extract the ``year`` and ``month`` in which a loan's revenue is booked. Both are null for open loans."""
    return year(return_date).cast("bigint").alias("year"), month(return_date).cast(
        "bigint"
    ).alias("month")


def compute_late_charges(fine_per_day: Decimal) -> dict[str, Column]:
    """Compute the fee, fine and total columns for a late return. Requires the book's ``priceperday`` column.

    The rental fee covers the whole loan, including late days. If the price or borrow date is null, the fee and
    total are null, but the fine still applies.
    """
    fee = (
        col("priceperday") * calendar_days_between("borrowdate", "actualreturndate")
    ).cast(AMOUNT_TYPE)
    fine = compute_fine(days_late(), fine_per_day)
    return {
        "amount": fee,
        "fineamount": fine,
        "totalamount": (fee + fine).cast(AMOUNT_TYPE),
    }
