"""Jobs that record handwritten return slips, keyed by copy, by book, or by member and copy.

Slips have no loan id, so each applies to every matching loan, including closed ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike, timestamp_lit, parse_timestamp
from lendlake.functions.loans import is_overdue
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import (
    join_parent,
    skew_safe_join,
    filter_referenced,
    semi_join,
)
from lendlake.plans.publishing import (
    ChangeResult,
    build_idempotency_key,
    publish_once,
    finalize_batch,
)
from lendlake.rules.deliveries import filter_unapplied_messages
from lendlake.rules.queues import QUEUE_ORDER, assign_librarian, waiting_members
from lendlake.rules.returns import close_loans, match_reservers_strict, settle_returns
from lendlake.rules.screening import with_overdue_loans
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import LOAN_RETURNS, TABLES
from lendlake.sources.scratch import stage
from lendlake.sources.targets import Target


def return_by_copy(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    as_of: TimestampLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Record slips keyed only by copy, and report each copy's availability before and after.

    Closes every loan of the copy at ``as_of``, lends it to the next member in the queue and bills late returns.
    Overdue members are skipped unless ``strict`` is set, in which case ``OverdueMemberError`` aborts the batch.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    slips = _read_return_slips(
        db, returns, filled=["copy_id"], blank=["borrow_id", "member_id"]
    )
    change_key = build_idempotency_key("return by copy", slips, as_of=as_of)
    return publish_once(
        db, target, change_key, partial(apply_copy_slips, db, slips, as_of, strict)
    ).read("report")


def return_by_book(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Recall every copy of the books on the slips, and lend one to the first member in each book's queue.

    Returns one row per recalled book with its outcome: 'returned', 'lent_on', or 'refused' if that member would
    still be overdue, in which case the book is left unchanged.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    slips = _read_return_slips(
        db, returns, filled=["book_id"], blank=["borrow_id", "copy_id"]
    )
    change_key = build_idempotency_key("return by book", slips, as_of=as_of)
    return publish_once(
        db, target, change_key, partial(apply_book_slips, db, slips, as_of)
    ).read("report")


def return_by_member_and_copy(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    as_of: TimestampLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Record dated slips keyed by member and copy, and return the existing and new bills of the matched loans.

    Dates must be YYYY-MM-DD or YYYY-MM-DD HH:MM:SS. Slips with any other format or no matching loan are rejected.
    Overdue members in the queue are skipped unless ``strict`` is set; then ``OverdueMemberError`` aborts the batch.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    slips = _read_return_slips(
        db, returns, filled=["member_id", "copy_id"], blank=["borrow_id"]
    )
    change_key = build_idempotency_key("return by member and copy", slips, as_of=as_of)
    return publish_once(
        db, target, change_key, partial(apply_dated_slips, db, slips, as_of, strict)
    ).read("report")


def apply_copy_slips(
    db: Library, slips: DataFrame, as_of: TimestampLike, strict: bool = False
) -> ChangeResult:
    """Close all loans of the copies on the slips at ``as_of``."""
    slips = filter_unapplied_messages(db, LOAN_RETURNS, slips)
    copies = stage(
        filter_referenced(db.bookcopies, slips, "copy_id").select(
            col("id").alias("copy_id"), col("availability").alias("availability_before")
        )
    )
    closed_loans = close_loans(
        db, copies.select("copy_id", timestamp_lit(as_of).alias("actualreturndate"))
    )
    settlement = settle_returns(
        db,
        closed_loans,
        as_of,
        match_reservers_strict(db, closed_loans, as_of) if strict else None,
    )

    loan_counts = closed_loans.groupBy("copy_id").agg(
        count("*").alias("loans_changed"),
        count_if(isnull("previous_return")).alias("loans_closed"),
    )
    availability = (
        when(col("is_lent_on"), policy.CHECKED_OUT)
        .when(col("loans_changed") > 0, policy.ON_SHELF)
        .otherwise(col("availability_before"))
    )
    report = (
        copies.join(loan_counts, "copy_id", "left")
        .join(
            settlement.new_loans.select("copy_id", lit(True).alias("is_lent_on")),
            "copy_id",
            "left",
        )
        .fillna(0, ["loans_changed", "loans_closed"])
        .select(
            *loan_counts.columns,
            "availability_before",
            availability.alias("availability_after")
        )
    )
    validated_df = _flag_matched(slips, copies.select("copy_id")).withColumn(
        "reason", when(isnull("is_matched"), "unknown_copy")
    )
    return finalize_batch(settlement.db, LOAN_RETURNS, report, validated_df)


def apply_book_slips(
    db: Library, slips: DataFrame, as_of: TimestampLike
) -> ChangeResult:
    """Close all loans of the books on the slips at ``as_of``, evaluating each book against the pre-batch state."""
    slips = filter_unapplied_messages(db, LOAN_RETURNS, slips)
    copies = stage(
        semi_join(
            db.bookcopies.select(col("id").alias("copy_id"), "book_id"),
            slips,
            "book_id",
        )
    )
    recalls = stage(_resolve_recall_outcomes(db, copies, as_of))

    accepted_books = recalls.filter(col("outcome") != "refused").select("book_id")
    return_dates = copies.join(accepted_books, "book_id", "left_semi").select(
        "copy_id", timestamp_lit(as_of).alias("actualreturndate")
    )
    handovers = recalls.filter(col("outcome") == "lent_on").select(
        "copy_id", "book_id", "member_id", "employee_id"
    )
    settlement = settle_returns(db, close_loans(db, return_dates), as_of, handovers)

    report = recalls.withColumnsRenamed(
        {"member_id": "next_member_id", "copy_id": "lent_copy_id"}
    ).select("book_id", "loans_matched", "next_member_id", "outcome", "lent_copy_id")
    reason = when(isnull("outcome"), "no_matching_loan").when(
        col("outcome") == "refused", "refused"
    )
    validated_df = slips.join(
        recalls.select("book_id", "outcome"), "book_id", "left"
    ).withColumn("reason", reason)
    return finalize_batch(settlement.db, LOAN_RETURNS, report, validated_df)


def apply_dated_slips(
    db: Library, slips: DataFrame, as_of: TimestampLike, strict: bool = False
) -> ChangeResult:
    """Close all loans of each member and copy pair at its earliest parseable slip date."""
    parsed_slips = filter_unapplied_messages(db, LOAN_RETURNS, slips).withColumn(
        "written", parse_timestamp(col("slipdate"))
    )
    valid_slips = parsed_slips.dropna(subset="written")
    return_dates = valid_slips.groupBy("member_id", "copy_id").agg(
        F.min("written").alias("actualreturndate")
    )
    closed_loans = close_loans(db, return_dates)
    settlement = settle_returns(
        db,
        closed_loans,
        as_of,
        match_reservers_strict(db, closed_loans, as_of) if strict else None,
    )

    bills = union_by_name(
        df.select(*TABLES["payments"].columns, lit(is_new).alias("is_new"))
        for df, is_new in ((db.payments, False), (settlement.new_bills, True))
    )
    report = join_parent(bills, "borrowingid", closed_loans, "actualreturndate").select(
        *bills.columns, "actualreturndate"
    )
    reason = when(isnull("written"), "unreadable_date").when(
        isnull("is_matched"), "no_matching_loan"
    )
    validated_df = _flag_matched(
        parsed_slips, closed_loans.select("member_id", "copy_id").distinct()
    ).withColumn("reason", reason)
    return finalize_batch(settlement.db, LOAN_RETURNS, report, validated_df)


def _resolve_recall_outcomes(
    db: Library, copies: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return the ``outcome``, next ``member_id`` and assigned copy for each recalled book that has loans."""
    loans = db.borrows.select(
        "copy_id", "member_id", is_overdue(as_of).alias("is_overdue")
    )
    loan_counts = stage(
        loans.join(copies, "copy_id")
        .groupBy(
            "book_id", when(col("is_overdue"), col("member_id")).alias("member_id")
        )
        .agg(count("*").alias("loans"), F.min("copy_id").alias("copy_id"))
    )
    books = loan_counts.groupBy("book_id").agg(
        F.sum("loans").alias("loans_matched"), F.min("copy_id").alias("copy_id")
    )
    next_members = (
        waiting_members(db, copies)
        .groupBy("book_id")
        .agg(min_by("member_id", struct(*QUEUE_ORDER)).alias("member_id"))
    )
    # Exclude the next member's overdue loans of this book, since the recall itself closes them.
    cleared_counts = loan_counts.select(
        "book_id", "member_id", col("loans").alias("cleared")
    )
    next_members = with_overdue_loans(
        db, assign_librarian(db, next_members), as_of
    ).join(cleared_counts, ["book_id", "member_id"], "left")
    outcome = (
        when(isnull("member_id"), "returned")
        .when(col("overdue_loans") > zeroifnull("cleared"), "refused")
        .otherwise("lent_on")
    )
    return books.join(next_members, "book_id", "left").withColumns(
        {"outcome": outcome, "copy_id": when(outcome == "lent_on", col("copy_id"))}
    )


def _read_return_slips(
    db: Library, returns: Feed, filled: list[str], blank: list[str]
) -> DataFrame:
    return (
        read_feed(db, LOAN_RETURNS, returns)
        .dropna(subset=filled)
        .filter(coalesce(*blank).isNull())
    )


def _flag_matched(slips: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``is_matched``: true if the slip matches a row in ``keys_df``, otherwise null."""
    return skew_safe_join(
        slips, keys_df.withColumn("is_matched", lit(True)), *keys_df.columns, how="left"
    )
