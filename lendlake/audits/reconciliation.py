"""Reconcile the stored tables against the results expected from the lending rules."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    when,
    zeroifnull,
)

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike, next_microsecond, timestamp_lit
from lendlake.functions.loans import is_returned_late, is_open, compute_late_charges
from lendlake.functions.money import TOTAL_TYPE, coalesce_amount, total
from lendlake.operators.intervals import find_overlapping_pairs, count_active_spans
from lendlake.operators.relations import with_book
from lendlake.plans.publishing import ChangeResult, origin, publish_once
from lendlake.rules.availability import update_copy_availability
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.scratch import stage
from lendlake.sources.targets import Target


def availability_reconciliation(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Repair availability flags that are inconsistent with the loans, and return the affected copies.

    A copy should be checked out if and only if it has an open loan. Stock reports rely on the flag, so run this first.
    """
    db = open_library(spark, source)
    return publish_once(
        db,
        target,
        f"repair availability in {origin(db)}",
        partial(_repair_availability_flags, db),
    ).read("report")


def payment_reconciliation(
    spark: SparkSession, source: Source, fine_per_day: Decimal = policy.FINE_PER_DAY
) -> DataFrame:
    """List late returns with a billing discrepancy, classified as 'unbilled', 'unpriced', 'under' or 'over'.

    Detects waived fines, duplicate bills and missing bills. Bills are summed per loan, including refunds.
    """
    db = open_library(spark, source)
    late_returns = db.borrows.filter(is_returned_late()).select(
        col("id").alias("borrow_id"),
        "copy_id",
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )
    expected_totals = with_book(db, late_returns, "priceperday").select(
        "borrow_id",
        compute_late_charges(fine_per_day)["totalamount"].alias("expected_total"),
    )
    billed_totals = db.payments.groupBy(col("borrowingid").alias("borrow_id")).agg(
        count("*").alias("payment_count"), total("totalamount").alias("billed_total")
    )
    finding = (
        when(col("payment_count") == 0, "unbilled")
        .when(isnull("expected_total"), "unpriced")
        .when(col("difference") < 0, "under")
        .when(col("difference") > 0, "over")
    )
    return (
        expected_totals.join(billed_totals, "borrow_id", "left")
        .withColumns(
            {
                "payment_count": zeroifnull("payment_count"),
                "billed_total": coalesce_amount("billed_total"),
            }
        )
        .withColumn(
            "difference", (col("billed_total") - col("expected_total")).cast(TOTAL_TYPE)
        )
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def overlapping_loans(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Find all pairs of overlapping loans for the same copy, treating open loans as ending at ``as_of``.

    The lending rules do not check that a copy is available at checkout, so unrecorded returns show up here.
    """
    spans = open_library(spark, source).borrows.select(
        "copy_id",
        "id",
        col("borrowdate").alias("start"),
        coalesce("actualreturndate", timestamp_lit(as_of)).alias("end"),
    )
    valid_spans = spans.filter(col("copy_id").isNotNull() & (col("start") < col("end")))
    return find_overlapping_pairs(valid_spans, "copy_id").select(
        col("first_id").alias("first_borrow_id"),
        col("second_id").alias("second_borrow_id"),
        "copy_id",
        col("start").alias("overlap_start"),
        col("end").alias("overlap_end"),
    )


def overdue_rule_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Find loans that started while the member had an earlier loan overdue, along with the issuing librarian.

    The overdue rule is evaluated when a loan is recorded, so a backdated loan can bypass it.
    """
    loans = open_library(spark, source).borrows.dropna(
        subset=["member_id", "borrowdate"]
    )
    overdue_spans = loans.dropna(subset="expectedreturndate").select(
        "member_id",
        next_microsecond(greatest("borrowdate", "expectedreturndate")).alias("start"),
        col("actualreturndate").alias("end"),
    )
    checkouts = loans.select(
        col("id").alias("borrow_id"), "member_id", "employee_id", "borrowdate"
    )
    active_counts = count_active_spans(
        checkouts, overdue_spans, "member_id", time="borrowdate", tiebreak="borrow_id"
    )
    breaches = active_counts.filter(isnull("change") & (col("active") > 0))
    return breaches.select(*checkouts.columns, col("active").alias("overdue_loans"))


def _repair_availability_flags(db: Library) -> ChangeResult:
    open_loan_counts = (
        db.borrows.filter(is_open())
        .groupBy(col("copy_id").alias("id"))
        .agg(count("*").alias("open_loans"))
    )
    derived_availability = when(isnull("open_loans"), policy.ON_SHELF).otherwise(
        policy.CHECKED_OUT
    )
    mismatches = stage(
        db.bookcopies.join(open_loan_counts, "id", "left")
        .filter(~col("availability").eqNullSafe(derived_availability))
        .select(
            col("id").alias("copy_id"),
            "book_id",
            col("availability").alias("stored_availability"),
            derived_availability.alias("derived_availability"),
            zeroifnull("open_loans").alias("open_loans"),
        )
    )
    is_on_loan = col("open_loans") > 0
    return ChangeResult(
        update_copy_availability(
            db,
            returned=mismatches.filter(~is_on_loan),
            lent=mismatches.filter(is_on_loan),
        ),
        report=mismatches,
    )
