"""Reports on loans: upcoming due dates, overdue loans, late returns and loan history.

Sorted reports use the loan id as the final sort key. This makes the order deterministic and lets Spark spread a
large number of ties over several tasks.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike, calendar_days_between, timestamp_lit
from lendlake.functions.loans import (
    is_returned_late,
    days_late,
    days_overdue,
    is_due_within,
    is_overdue,
)
from lendlake.functions.money import compute_fine
from lendlake.operators.joins import join_parent, with_parent_row
from lendlake.operators.relations import with_book, with_copy, with_member
from lendlake.sources.library import Library, Source, open_library

_DATE_COLUMNS = ("borrowdate", "expectedreturndate", "actualreturndate")


def due_soon(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    days: int = policy.REMINDER_DAYS,
) -> DataFrame:
    """Return open loans due within ``days``, soonest first, for member reminders."""
    loans = _join_loan_details(open_library(spark, source), is_due_within(as_of, days))
    return loans.orderBy("expectedreturndate", "id").select(
        col("fullname").alias("member_name"),
        "email",
        "title",
        "borrowdate",
        "expectedreturndate",
        calendar_days_between(timestamp_lit(as_of), "expectedreturndate").alias(
            "days_remaining"
        ),
    )


def overdue_loans(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    fine_per_day: Decimal = policy.FINE_PER_DAY,
) -> DataFrame:
    """Return overdue loans, most overdue first, with contact details, the accrued fine and whether a bill exists.

    Used to follow up on unreturned copies. The fine is an estimate because loans are billed only on return.
    """
    db = open_library(spark, source)
    billed_loan_ids = db.payments.select(col("borrowingid").alias("id")).distinct()
    return (
        _join_loan_details(db, is_overdue(as_of))
        .join(billed_loan_ids.withColumn("is_billed", lit(True)), "id", "left")
        .withColumn("days_overdue", days_overdue(as_of))
        .orderBy(desc("days_overdue"), "id")
        .select(
            "title",
            col("fullname").alias("member_name"),
            "email",
            "expectedreturndate",
            "days_overdue",
            compute_fine(col("days_overdue"), fine_per_day).alias("estimated_fine"),
            when(col("is_billed"), "Yes").otherwise("No").alias("payment_created"),
        )
    )


def overdue_brief(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Return the title, member name and days overdue for each overdue loan."""
    loans = _join_loan_details(open_library(spark, source), is_overdue(as_of))
    return loans.select("title", "fullname", days_overdue(as_of).alias("days_overdue"))


def loans_by_librarian(
    spark: SparkSession, source: Source, librarian_id: int = defaults.LIBRARIAN_ID
) -> DataFrame:
    """Return all open and closed loans issued by a librarian.

    Used to audit a librarian's work, even if they are no longer in the staff table.
    """
    loans = _join_loan_details(
        open_library(spark, source), col("employee_id") == librarian_id
    )
    return loans.select(
        col("id").alias("borrow_id"),
        col("fullname").alias("member_name"),
        "title",
        "borrowdate",
    )


def late_returns(spark: SparkSession, source: Source) -> DataFrame:
    """List loans returned after their due time. A late return on the due date counts as 0 days late.

    Used to verify fines and analyze late returns. For open loans, see ``overdue_loans``.
    """
    db = open_library(spark, source)
    loans = db.borrows.filter(is_returned_late()).select("copy_id", *_DATE_COLUMNS)
    return with_book(db, loans, "title").select(
        "title",
        "actualreturndate",
        "expectedreturndate",
        days_late().alias("days_late"),
    )


def member_loan_history(
    spark: SparkSession, source: Source, member_id: int = defaults.MEMBER_ID
) -> DataFrame:
    """Return a member's loans with each copy's current serial number.

    Used to answer member questions at the desk. Returns no rows for an unknown member.
    """
    db = open_library(spark, source)
    loans = db.borrows.filter(col("member_id") == member_id).select(
        "copy_id", *_DATE_COLUMNS
    )
    loans = join_parent(
        with_copy(db, loans, "serialnumber"), "book_id", db.books, "title"
    )
    return with_parent_row(loans, db.members, member_id, "fullname").select(
        "fullname", "title", "serialnumber", *_DATE_COLUMNS
    )


def member_loan_history_brief(
    spark: SparkSession, source: Source, member_id: int = defaults.LARGEST_ACCOUNT_ID
) -> DataFrame:
    """Return a member's loan history without serial numbers."""
    return member_loan_history(spark, source, member_id).drop("serialnumber")


def _join_loan_details(db: Library, condition: Column) -> DataFrame:
    """Add title, member name and email to the loans matching ``condition`` whose member, copy and book exist."""
    loans = db.borrows.filter(condition).select(
        "id", "member_id", "copy_id", *_DATE_COLUMNS
    )
    return with_member(db, with_book(db, loans, "title"), "fullname", "email")
