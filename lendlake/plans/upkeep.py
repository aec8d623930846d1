"""Idempotent maintenance jobs that each apply a single lending rule."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendlake import policy
from lendlake.plans.publishing import (
    ChangeResult,
    build_idempotency_key,
    origin,
    publish_once,
)
from lendlake.rules.availability import update_copy_availability
from lendlake.rules.billing import build_bills, compute_unbilled_charges
from lendlake.rules.lending import partition_by_open_status, with_serial_numbers
from lendlake.rules.returns import get_earliest_return_dates
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import LOAN_REQUESTS, LOAN_RETURNS, TABLES
from lendlake.sources.targets import Target


def mark_copies_out(
    spark: SparkSession, source: Source, target: Target = None, requests: Feed = None
) -> DataFrame:
    """Mark every requested copy as checked out, without validating the requests, and return all copies."""
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_REQUESTS, requests)

    def apply_change() -> ChangeResult:
        return ChangeResult(update_copy_availability(db, lent=batch))

    snapshot = publish_once(
        db, target, build_idempotency_key("mark copies out", batch), apply_change
    )
    return snapshot.read("bookcopies").select(*TABLES["bookcopies"].columns)


def mark_copies_in(
    spark: SparkSession, source: Source, target: Target = None, returns: Feed = None
) -> DataFrame:
    """Mark the copy of every scanned return as available, without fulfilling reservations, and return all copies."""
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_RETURNS, returns)

    def apply_change() -> ChangeResult:
        return ChangeResult(
            update_copy_availability(
                db,
                returned=db.borrows.join(
                    get_earliest_return_dates(batch), "id", "left_semi"
                ),
            )
        )

    snapshot = publish_once(
        db, target, build_idempotency_key("mark copies in", batch), apply_change
    )
    return snapshot.read("bookcopies").select(*TABLES["bookcopies"].columns)


def stamp_serials(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Backfill every loan with its copy's serial number for traceability, and return all loans."""
    db = open_library(spark, source)

    def apply_change() -> ChangeResult:
        return ChangeResult(
            db.overwrite(
                "borrows",
                partition_by_open_status(
                    with_serial_numbers(db.borrows, db.bookcopies)
                ),
            )
        )

    snapshot = publish_once(db, target, f"stamp serials in {origin(db)}", apply_change)
    return snapshot.read("borrows").select(*TABLES["borrows"].columns)


def bill_late_returns(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    fine_per_day: Decimal = policy.FINE_PER_DAY,
) -> DataFrame:
    """Bill every stored loan that was returned late and has no bill yet, and return the new bills.

    This backfills returns that were stored without the billing rule. Loans with any bill, paid or unpaid, are skipped.
    """
    db = open_library(spark, source)

    def apply_change() -> ChangeResult:
        bills = build_bills(
            db, compute_unbilled_charges(db, db.borrows, fine_per_day=fine_per_day)
        )
        return ChangeResult(db.insert("payments", bills), report=bills)

    bills = publish_once(
        db,
        target,
        f"bill late returns at {fine_per_day:.2f} in {origin(db)}",
        apply_change,
    ).read("report")
    return bills.select(
        "borrowingid",
        *(name for name in TABLES["payments"].columns if name != "borrowingid"),
    )
