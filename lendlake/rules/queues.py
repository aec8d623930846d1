"""Allocate returned copies to waiting members in FIFO order per book."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, struct

from lendlake import policy
from lendlake.functions.clock import TimestampLike, add_days, timestamp_lit
from lendlake.operators.joins import skew_safe_join, semi_join
from lendlake.operators.relations import (
    scope_to_members,
    filter_existing_members,
    with_copy,
)
from lendlake.operators.running import SortOrder, ranked
from lendlake.rules.lending import build_loans
from lendlake.rules.screening import count_overdue_loans_by_member
from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.library import Library
from lendlake.sources.scratch import stage

# Order queues by reservation date (nulls first), breaking ties by reservation ID.
QUEUE_ORDER = ("reservationdate", "reserve_id")


def waiting_members(db: Library, books: DataFrame | None = None) -> DataFrame:
    """Return one row per book and existing member with a reservation, filtered by ``books.book_id`` if given.

    ``reserve_id`` and ``reservationdate`` come from the member's earliest reservation for the book, and
    ``reservations`` is the member's total reservation count for it.
    """
    entries = _get_queue_entries(db, books)
    return filter_existing_members(db, entries).select(*entries.columns)


def with_queue_position(waiting: DataFrame) -> DataFrame:
    """Add each waiting member's 1-based ``queue_position`` for the book."""
    return ranked(waiting, ["book_id"], QUEUE_ORDER, "queue_position")


def match_reservers(
    db: Library, closed_loans: DataFrame, skip_overdue_at: TimestampLike | None
) -> DataFrame:
    """Return the handovers (``copy_id``, ``book_id``, ``member_id``) for the copies in ``closed_loans``.

    Copies are allocated in return order, and each handover is assigned a librarian's ``employee_id``.
    """
    earliest_returns = closed_loans.groupBy("copy_id").agg(
        F.min("actualreturndate").alias("returned")
    )
    matches = pair_with_queues(
        db, with_copy(db, earliest_returns), ["returned", "copy_id"], skip_overdue_at
    )
    return assign_librarian(db, matches.select("copy_id", "book_id", "member_id"))


def pair_with_queues(
    db: Library,
    copies: DataFrame,
    order: SortOrder,
    skip_overdue_at: TimestampLike | None,
) -> DataFrame:
    """Match each book's n-th copy to the n-th member in its queue, equivalent to allocating ``copies`` one by one.

    Members with overdue loans as of ``skip_overdue_at`` are skipped but keep their place in the queue.
    """
    copies = stage(copies.filter(col("book_id").isNotNull()))
    entries = stage(_get_queue_entries(db, copies).drop("reservations"))
    scoped_db = scope_to_members(db, entries)
    waiting = filter_existing_members(scoped_db, entries)
    if skip_overdue_at is not None:
        waiting = skew_safe_join(
            waiting,
            count_overdue_loans_by_member(scoped_db, skip_overdue_at),
            "member_id",
            how="left_anti",
        )
    rank_actions = [
        partial(ranked, copies, ["book_id"], order, "queue_position"),
        partial(with_queue_position, waiting),
    ]
    ranked_copies, ranked_members = run_concurrently(db.spark, rank_actions)
    return ranked_copies.join(ranked_members, ["book_id", "queue_position"])


def assign_librarian(db: Library, handovers: DataFrame) -> DataFrame:
    """Set each handover's ``employee_id`` to the lowest librarian ID. Return no rows if there are no librarians."""
    assigned = handovers.withColumn(
        "employee_id", db.librarians.select(F.min("id")).scalar()
    )
    return assigned.filter(col("employee_id").isNotNull())


def build_handover_loans(
    db: Library,
    handovers: DataFrame,
    as_of: TimestampLike,
    loan_days: int = policy.LOAN_DAYS,
) -> DataFrame:
    """Build a loan for each handover, starting at ``as_of`` and due ``loan_days`` days later."""
    date_columns = {
        "borrowdate": timestamp_lit(as_of),
        "expectedreturndate": add_days(timestamp_lit(as_of), loan_days),
    }
    return build_loans(db, stage(handovers).withColumns(date_columns), order="copy_id")


def delete_fulfilled_reservations(db: Library, handovers: DataFrame) -> Library:
    """Delete all reservations that match a handover on ``book_id`` and ``member_id``."""
    return db.delete("reserves", handovers.select("book_id", "member_id"))


def with_first_claim(events: DataFrame) -> DataFrame:
    """Add ``is_first_claim``, which flags the event with the lowest ``event_id`` per non-null ``reserve_id``."""
    first_claims = events.groupBy("reserve_id").agg(
        F.min("event_id").alias("first_claim")
    )
    joined = skew_safe_join(events, first_claims, "reserve_id", how="left")
    return joined.select(
        *events.columns, equal_null("event_id", "first_claim").alias("is_first_claim")
    )


def as_reservations(events: DataFrame) -> DataFrame:
    """Map reservation events to the ``reserves`` schema."""
    return events.select(
        col("reserve_id").alias("id"),
        "book_id",
        "member_id",
        col("ts").alias("reservationdate"),
    )


def _get_queue_entries(db: Library, books: DataFrame | None) -> DataFrame:
    reserves = db.reserves.select(
        "book_id", "member_id", "reservationdate", col("id").alias("reserve_id")
    )
    if books is not None:
        reserves = semi_join(reserves, books, "book_id")
    return (
        reserves.filter(col("book_id").isNotNull())
        .groupBy("book_id", "member_id")
        .agg(
            F.min(struct(*QUEUE_ORDER)).alias("first"), count("*").alias("reservations")
        )
        .select(
            "book_id",
            "member_id",
            "first.reserve_id",
            "first.reservationdate",
            "reservations",
        )
    )
