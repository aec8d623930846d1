"""Jobs that record scanned returns, each with a loan id and a return timestamp."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike
from lendlake.operators.joins import flag_parent_exists, flag_references, skew_safe_join
from lendlake.plans.publishing import (
    ChangeResult,
    build_idempotency_key,
    publish_once,
    finalize_batch,
)
from lendlake.rules.deliveries import filter_unapplied_messages
from lendlake.rules.queues import match_reservers
from lendlake.rules.returns import (
    Settlement,
    close_loans,
    get_earliest_return_dates,
    settle_returns,
)
from lendlake.rules.screening import (
    OverdueMemberError,
    count_overdue_loans_by_member,
    require_no_overdue_members,
)
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import LOAN_RETURNS
from lendlake.sources.snapshots import SnapshotFolder
from lendlake.sources.targets import Target, open_target


def record_returns(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    as_of: TimestampLike | None = None,
    only_open: bool = False,
) -> DataFrame:
    """Set return dates, update copy availability, fulfil reservations and bill late returns.

    Overdue members are skipped but keep their queue positions. The return date of an already closed loan is
    overwritten unless ``only_open`` is set. Returns one row per returned loan, with its bill and the next borrower.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_RETURNS, returns)
    change_key = build_idempotency_key(
        "record returns of open loans" if only_open else "record returns",
        batch,
        as_of=as_of,
    )
    return publish_once(
        db, target, change_key, partial(apply_returns, db, batch, as_of, only_open)
    ).read("report")


def record_returns_all_or_nothing(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    as_of: TimestampLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Record returns in strict reservation order, aborting the whole batch on any conflict.

    Returns the conflicts: copies that would go to a member who is still overdue. They are also published to
    ``<target>/conflicts``. If any exist, no table is modified, and ``strict`` raises ``OverdueMemberError``.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_RETURNS, returns)
    target_path = open_target(db, target, may_advance_source=True).folder.path
    conflict_log = SnapshotFolder(spark, f"{target_path}/conflicts")
    change_key = build_idempotency_key("record all returns or none", batch, as_of=as_of)

    def apply_change() -> ChangeResult:
        scans = filter_unapplied_messages(db, LOAN_RETURNS, batch)
        closed_loans = close_loans(db, get_earliest_return_dates(scans))
        handovers = match_reservers(db, closed_loans, skip_overdue_at=None)
        detected_conflicts = _find_overdue_conflicts(
            db.update("borrows", closed_loans), handovers, as_of
        )
        conflicts = conflict_log.publish(
            {"conflicts": detected_conflicts}, change_key
        ).read("conflicts")
        require_no_overdue_members(conflicts)
        settlement = settle_returns(db, closed_loans, as_of, handovers)
        return finalize_batch(
            settlement.db,
            LOAN_RETURNS,
            conflicts,
            _with_rejection_reasons(scans, closed_loans),
        )

    try:
        return publish_once(db, target_path, change_key, apply_change).read("report")
    except OverdueMemberError:
        if strict:
            raise
        return conflict_log.latest.read("conflicts")


def apply_returns(
    db: Library, returns: DataFrame, as_of: TimestampLike, only_open: bool = False
) -> ChangeResult:
    """Apply a batch of return scans, using the earliest timestamp when a loan has duplicate scans."""
    scans = filter_unapplied_messages(db, LOAN_RETURNS, returns)
    closed_loans = close_loans(db, get_earliest_return_dates(scans), only_open)
    settlement = settle_returns(db, closed_loans, as_of)
    return finalize_batch(
        settlement.db,
        LOAN_RETURNS,
        _build_returns_report(db, closed_loans, settlement),
        _with_rejection_reasons(scans, closed_loans),
    )


def _build_returns_report(
    db: Library, closed_loans: DataFrame, settlement: Settlement
) -> DataFrame:
    loans = closed_loans.select(
        col("id").alias("borrow_id"), "copy_id", "actualreturndate"
    )
    bills = settlement.new_bills.select(
        col("borrowingid").alias("borrow_id"), "paymentid", "totalamount"
    )
    next_members = settlement.new_loans.select(
        "copy_id", col("member_id").alias("next_member_id")
    )
    availability = when(col("next_member_id").isNotNull(), policy.CHECKED_OUT).when(
        col("copy_known"), policy.ON_SHELF
    )
    return (
        flag_references(loans, copy_known=("copy_id", db.bookcopies))
        .join(next_members, "copy_id", "left")
        .join(bills, "borrow_id", "left")
        .select(
            *loans.columns,
            col("paymentid").isNotNull().alias("billed"),
            "totalamount",
            "next_member_id",
            availability.alias("availability"),
        )
    )


def _with_rejection_reasons(scans: DataFrame, closed_loans: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to the scans that did not close a loan."""
    reason = (
        when(col("borrow_id").isNull(), "no_loan_id")
        .when(col("actualreturndate").isNull(), "no_date")
        .when(~col("is_matched"), "no_matching_loan")
    )
    return flag_parent_exists(
        scans, "borrow_id", closed_loans, "is_matched"
    ).withColumn("reason", reason)


def _find_overdue_conflicts(
    db: Library, handovers: DataFrame, as_of: TimestampLike
) -> DataFrame:
    return skew_safe_join(
        handovers, count_overdue_loans_by_member(db, as_of), "member_id"
    ).select(
        "copy_id",
        "book_id",
        "member_id",
        "overdue_loans",
        lit(policy.OVERDUE_ERROR_CODE).alias("error_code"),
    )
