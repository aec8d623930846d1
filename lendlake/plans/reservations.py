"""Jobs that add and fulfil reservations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import flag_parent_exists, flag_references
from lendlake.plans.publishing import (
    ChangeResult,
    build_idempotency_key,
    publish_once,
    finalize_batch,
)
from lendlake.rules.deliveries import filter_unapplied_messages
from lendlake.rules.queues import (
    as_reservations,
    build_handover_loans,
    delete_fulfilled_reservations,
    match_reservers,
    with_first_claim,
)
from lendlake.rules.returns import close_loans, get_earliest_return_dates
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import DESK_EVENTS, LOAN_RETURNS, TABLES
from lendlake.sources.scratch import stage
from lendlake.sources.targets import Target

_RESERVATION_COLUMNS = tuple(TABLES["reserves"].columns)


def add_reservations(
    spark: SparkSession, source: Source, target: Target = None, events: Feed = None
) -> DataFrame:
    """Append reservations from desk events using caller-supplied ids, enforcing primary and foreign keys.

    An event is rejected if its id is null or already exists, or its book or member is unknown. Returns the updated
    reservations table with an ``is_new`` flag. Reapplying the same events to the result adds nothing.
    """
    db = open_library(spark, source)
    batch = read_feed(db, DESK_EVENTS, events)
    change_key = build_idempotency_key("add reservations", batch)
    snapshot = publish_once(
        db, target, change_key, partial(apply_reservations, db, batch)
    )
    reserves = flag_parent_exists(
        snapshot.read("reserves"), "id", snapshot.read("report"), "is_new"
    )
    return reserves.select(*_RESERVATION_COLUMNS, "is_new")


def fulfil_reservations(
    spark: SparkSession,
    source: Source,
    returns: Feed = None,
    as_of: TimestampLike = defaults.AS_OF,
    loan_days: int = policy.LOAN_DAYS,
) -> DataFrame:
    """Build the loans that assign each returned copy to the member with the oldest reservation for its book.

    Members who still have overdue loans after the returns are skipped. This is a dry run: nothing is published.
    """
    db = open_library(spark, source)
    handovers = _match_returns_to_reservations(
        db, read_feed(db, LOAN_RETURNS, returns), as_of
    )
    return build_handover_loans(db, handovers, as_of, loan_days).select(
        "copy_id",
        "book_id",
        "member_id",
        col("id").alias("borrow_id"),
        "employee_id",
        "borrowdate",
        "expectedreturndate",
        "serialnumber",
    )


def remove_served_reservations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Delete the reservations fulfilled by a batch of returns, and return the remaining ones.

    All of a matched member's reservations for the book are deleted, not just the oldest.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_RETURNS, returns)

    def apply_change() -> ChangeResult:
        return ChangeResult(
            delete_fulfilled_reservations(
                db, stage(_match_returns_to_reservations(db, batch, as_of))
            )
        )

    snapshot = publish_once(
        db,
        target,
        build_idempotency_key("remove served reservations", batch, as_of=as_of),
        apply_change,
    )
    return snapshot.read("reserves").select(*_RESERVATION_COLUMNS)


def apply_reservations(db: Library, events: DataFrame) -> ChangeResult:
    """Append valid reservation events, deduplicating on ``reserve_id`` by keeping the lowest ``event_id``."""
    flagged_df = flag_references(
        stage(
            filter_unapplied_messages(
                db, DESK_EVENTS, events.filter(col("kind") == policy.RESERVE)
            )
        ),
        id_taken=("reserve_id", db.reserves),
        book_known=("book_id", db.books),
        member_known=("member_id", db.members),
    )
    validation_error = (
        when(isnull("reserve_id"), "no_id")
        .when(col("id_taken"), "id_taken")
        .when(~col("book_known"), "unknown_book")
        .when(~col("member_known"), "unknown_member")
    )
    checked_df = stage(
        flagged_df.select(*DESK_EVENTS.columns, validation_error.alias("reason"))
    )

    candidates = with_first_claim(checked_df.filter(isnull("reason")))
    new_reservations = as_reservations(candidates.filter("is_first_claim"))
    candidates = candidates.withColumn(
        "reason", when(~col("is_first_claim"), "id_repeated")
    )
    validated_df = union_by_name([checked_df.dropna(subset="reason"), candidates])
    return finalize_batch(
        db.insert("reserves", new_reservations),
        DESK_EVENTS,
        new_reservations,
        validated_df,
    )


def _match_returns_to_reservations(
    db: Library, returns: DataFrame, as_of: TimestampLike
) -> DataFrame:
    closed_loans = close_loans(db, get_earliest_return_dates(returns))
    return match_reservers(
        db.update("borrows", closed_loans), closed_loans, skip_overdue_at=as_of
    )
