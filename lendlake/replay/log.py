"""Order the desk log and precompute everything that does not depend on the lending rules.

Events are numbered from 1 by timestamp and id; stored records have position 0. Each candidate loan gets three
positions: ``at``, where it opens; ``overdue_from``, where it is first overdue; and ``closed_at``, the next return
of its copy by any member. The last two are null if the log ends before then.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from lendlake import policy
from lendlake.functions.clock import add_days, microseconds_between, timestamp_lit
from lendlake.functions.loans import is_open
from lendlake.operators.grouping import union_by_name
from lendlake.operators.intervals import with_next_event_time
from lendlake.operators.joins import flag_parent_exists, join_parent, semi_join
from lendlake.operators.relations import filter_existing_members
from lendlake.operators.running import with_running_aggregates, running_sum
from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.library import Library
from lendlake.sources.scratch import stage

LOAN_COLUMNS = ("member_id", "at", "overdue_from", "closed_at")

# A checkout due in fewer days than this is short: a rare entry error that can block the member almost immediately.
SHORT_LOAN_DAYS = 7

_NULL_DATE_SORT_KEY = -(2**63)


class DeskLog(NamedTuple):
    """The preprocessed desk log.

    ``returns`` and ``reservations`` cover only books that have both, since a handover requires both.
    """

    events: DataFrame
    stored_loans: DataFrame
    checkouts: DataFrame
    returns: DataFrame
    reservations: DataFrame


def read_log(db: Library, feed: DataFrame, loan_days: int) -> DeskLog:
    """Order the feed's events and compute the overdue and close positions of each candidate loan."""
    stored_loans = db.borrows.filter(is_open()).select(
        "id", "member_id", "copy_id", "expectedreturndate"
    )
    events, due_positions = _assign_positions(
        stage(_prepare_events(db, feed, loan_days)), stored_loans
    )
    is_reserve = col("kind") == policy.RESERVE
    is_return = col("kind") == policy.RETURN

    loans = union_by_name(
        [stored_loans.withColumn("at", lit(0)), events.filter(~is_reserve)]
    )
    loans = loans.join(due_positions, "expectedreturndate", "left").withColumn(
        "overdue_from", when(col("due_at").isNotNull(), greatest("at", "due_at") + 1)
    )
    is_short = (
        (col("expectedreturndate") < add_days(col("ts"), SHORT_LOAN_DAYS))
        .eqNullSafe(True)
        .alias("is_short")
    )
    loans = loans.select(
        "id", "kind", "book_id", "copy_id", "member_id", "at", "overdue_from", is_short
    )
    loans = with_next_event_time(
        loans,
        events.filter(is_return),
        "copy_id",
        "at",
        tiebreak="id",
        name="closed_at",
    )

    reservations = _collect_reservations(db, events.filter(is_reserve))
    dfs = [
        loans.filter(col("at") == 0).select(*LOAN_COLUMNS),
        loans.filter(col("kind") == policy.CHECKOUT).select(*LOAN_COLUMNS, "is_short"),
        semi_join(loans.filter(is_return), reservations, "book_id")
        .select("book_id", *LOAN_COLUMNS)
        .drop("member_id"),
        semi_join(reservations, events.filter(is_return), "book_id"),
    ]
    return DeskLog(
        events, *run_concurrently(db.spark, [partial(stage, df) for df in dfs])
    )


def _prepare_events(db: Library, feed: DataFrame, loan_days: int) -> DataFrame:
    """Deduplicate events and keep those with a timestamp, a known kind and the references that kind requires.

    Each return is enriched with its copy's book and the due time that applies if the copy is handed over.
    """
    is_reserve = col("kind") == policy.RESERVE
    is_return = col("kind") == policy.RETURN
    columns = (
        "event_id",
        "ts",
        "kind",
        "member_id",
        "book_id",
        "copy_id",
        "expectedreturndate",
    )
    events = feed.filter(
        col("ts").isNotNull() & col("kind").isin(*policy.EVENT_KINDS)
    ).select(*columns)
    events = flag_parent_exists(
        events.distinct(), "member_id", db.members, "member_known"
    )
    events = join_parent(
        events, "copy_id", db.bookcopies, struct("book_id").alias("copy"), how="left"
    )
    due_time = when(is_return, add_days(col("ts"), loan_days)).otherwise(
        col("expectedreturndate")
    )
    return (
        events.filter(
            (is_return | col("member_known")) & (is_reserve | col("copy").isNotNull())
        )
        .withColumn(
            "book_id", when(is_reserve, col("book_id")).otherwise(col("copy.book_id"))
        )
        .withColumn("expectedreturndate", due_time)
        .select(*columns)
    )


def _assign_positions(
    events: DataFrame, stored_loans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each event a position ``at``, and map each due time to ``due_at``, the last position at or before it.

    Due times with no later event cannot block a member and are omitted.
    """
    due_times = union_by_name([events, stored_loans]).select(
        col("expectedreturndate").alias("ts")
    )
    due_times = due_times.filter(
        col("ts") < events.select(F.max("ts")).scalar()
    ).distinct()
    is_event = col("event_id").isNotNull()
    positions = with_running_aggregates(
        union_by_name([events, due_times]),
        [],
        ["ts", ~is_event, "event_id"],
        at=running_sum(is_event.cast("int")),
    )
    due_positions = positions.filter(~is_event).select(
        col("ts").alias("expectedreturndate"), col("at").alias("due_at")
    )
    return positions.filter(is_event), due_positions


def _collect_reservations(db: Library, events: DataFrame) -> DataFrame:
    """Union stored and logged reservations, each with its log position ``at`` and date sort key ``since``."""
    stored = db.reserves.groupBy("book_id", "member_id").agg(
        F.min(_reservation_sort_key("reservationdate")).alias("since")
    )
    logged = events.select(
        "book_id", "member_id", _reservation_sort_key("ts").alias("since"), "at"
    )
    return (
        filter_existing_members(db, stored).withColumn("at", lit(0)).unionByName(logged)
    )


def _reservation_sort_key(date_column: str) -> Column:
    """Convert a reservation date to a numeric sort key, with nulls first."""
    return coalesce(
        microseconds_between(timestamp_lit(datetime.min), col(date_column)),
        lit(_NULL_DATE_SORT_KEY),
    )
