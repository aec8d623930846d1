"""Apply all lending rules to the desk event stream."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when

from lendlake import policy
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import (
    flag_references,
    filter_referenced,
    semi_join,
    filter_new_rows,
)
from lendlake.operators.relations import scope_to_members
from lendlake.rules.deliveries import mark_messages_applied, filter_unapplied_messages
from lendlake.rules.events import with_validity
from lendlake.rules.lending import build_loans, store_loans
from lendlake.rules.queues import as_reservations, with_first_claim
from lendlake.rules.returns import close_loans, settle_returns
from lendlake.rules.screening import with_overdue_loans
from lendlake.sources.feeds import Feed, stream_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import DESK_EVENTS, EVENT_OUTCOMES, REJECTED_EVENTS
from lendlake.sources.scratch import stage
from lendlake.sources.snapshots import Snapshot, SnapshotFolder, Tables
from lendlake.sources.targets import (
    Target,
    open_target,
    require_up_to_date,
    tables_to_publish,
)
from lendlake.streaming.runner import fold_stream

# The outcome recorded for each event kind when the event is applied successfully.
_SUCCESS_OUTCOME_BY_KIND = {
    policy.RESERVE: "queued",
    policy.RETURN: "closed",
    policy.CHECKOUT: "lent",
}
_REJECTION_OUTCOMES = ("invalid", "rejected", "blocked")


def stream_circulation(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update loans, copies, reservations and bills from the desk feed, and return each event's outcome.

    Each micro-batch applies reservations, then returns, then checkouts, as of its maximum event time.
    All tables are published atomically, so reports can query ``target`` while the stream is running.
    A reservation is 'queued', or 'rejected' if its id is missing or taken; a return is 'closed' or 'no_loan';
    a checkout is 'lent' or 'blocked'; and any event may be 'invalid'. Rejected, blocked and invalid events are stored
    in full, with their reason, in the dead-letter table ``rejected_events``.
    """
    db = open_library(spark, source)
    feed = stream_feed(db, DESK_EVENTS, events, files_per_batch)
    snapshots = open_target(db, target, may_advance_source=True)
    return fold_stream(
        feed,
        snapshots,
        EVENT_OUTCOMES.name,
        partial(_create_initial_tables, db, snapshots),
        _apply_events,
        interval,
    )


def _create_initial_tables(db: Library, snapshots: SnapshotFolder) -> Tables:
    require_up_to_date(db, snapshots)
    log_tables = {
        schema.name: db.table(schema.name)
        for schema in (EVENT_OUTCOMES, REJECTED_EVENTS)
    }
    return {**tables_to_publish(db, snapshots), **log_tables}


def _apply_events(current: Snapshot, batch: DataFrame) -> Tables:
    db = Library.from_snapshot(current)
    new_events = stage(
        filter_new_rows(batch.distinct(), current.read(EVENT_OUTCOMES.name), "event_id")
    )
    # An event without a recorded outcome may already have been applied by a batch job.
    unapplied = filter_unapplied_messages(
        db, DESK_EVENTS, new_events.select("event_id")
    ).withColumn("is_new", lit(True))
    events = stage(
        with_validity(db, new_events)
        .join(unapplied, "event_id", "left")
        .fillna(False, "is_new")
    )
    outcome = col("outcome")

    pending = events.filter("is_valid and is_new")
    result_dfs = []
    (clock,), (kinds,) = (
        batch.agg(F.max("ts")).first(),
        pending.agg(collect_set("kind")).first(),
    )
    for kind, handler in (
        (policy.RESERVE, _apply_reservations),
        (policy.RETURN, _apply_returns),
        (policy.CHECKOUT, _apply_checkouts),
    ):
        if kind in kinds:
            db, result_df = handler(db, pending.filter(col("kind") == kind), clock)
            db = mark_messages_applied(
                db,
                DESK_EVENTS,
                result_df.filter(outcome == _SUCCESS_OUTCOME_BY_KIND[kind]),
            )
            result_dfs.append(result_df)

    already_applied = events.filter("is_valid and not is_new").withColumn(
        "outcome", col("kind")
    )
    invalid = events.filter("not is_valid").withColumn("outcome", lit("invalid"))
    outcomes = union_by_name(
        [
            *result_dfs,
            already_applied.replace(_SUCCESS_OUTCOME_BY_KIND, subset="outcome"),
            invalid,
        ]
    ).hint("rebalance")
    db = db.insert(EVENT_OUTCOMES.name, outcomes)
    db = db.insert(
        REJECTED_EVENTS.name,
        outcomes.filter(outcome.isin(*_REJECTION_OUTCOMES)).withColumn(
            "reason", outcome
        ),
    )
    if "bookcopies" not in db.edited:
        return db.edited
    # Only copies referenced by the batch can have changed, so only their files are rewritten.
    affected_copies = stage(filter_referenced(db.bookcopies, pending, "copy_id"))
    return {
        **db.edited,
        "bookcopies": current.table("bookcopies").upsert(affected_copies, "id"),
    }


def _apply_reservations(
    db: Library, events: DataFrame, clock: datetime
) -> tuple[Library, DataFrame]:
    """Insert reservations with their desk-assigned ids. If several share an unused id, accept only the first."""
    claims = with_first_claim(
        stage(flag_references(events, id_taken=("reserve_id", db.reserves)))
    )
    outcome = when(col("is_first_claim") & ~col("id_taken"), "queued").otherwise(
        "rejected"
    )
    outcomes = stage(claims.withColumn("outcome", outcome))
    return (
        db.insert(
            "reserves", as_reservations(outcomes.filter(col("outcome") == "queued"))
        ),
        outcomes,
    )


def _apply_returns(
    db: Library, events: DataFrame, clock: datetime
) -> tuple[Library, DataFrame]:
    """Close each copy's open loans using its earliest return. Subsequent returns get the outcome 'no_loan'."""
    first_returns = events.groupBy("copy_id").agg(
        F.min(struct("ts", "event_id")).alias("first")
    )
    closed_loans = close_loans(
        db,
        first_returns.select("copy_id", col("first.ts").alias("actualreturndate")),
        only_open=True,
    )
    matched = semi_join(first_returns, closed_loans, "copy_id").select(
        "first.event_id", lit("closed").alias("outcome")
    )
    outcomes = stage(
        events.join(matched, "event_id", "left").fillna("no_loan", "outcome")
    )
    return settle_returns(db, closed_loans, clock).db, outcomes


def _apply_checkouts(
    db: Library, events: DataFrame, clock: datetime
) -> tuple[Library, DataFrame]:
    outcome = when(col("overdue_loans") > 0, "blocked").otherwise("lent")
    outcomes = stage(
        with_overdue_loans(scope_to_members(db, events), events, clock).withColumn(
            "outcome", outcome
        )
    )
    approved = outcomes.filter(col("outcome") == "lent").select(
        "event_id",
        "member_id",
        "copy_id",
        "employee_id",
        col("ts").alias("borrowdate"),
        "expectedreturndate",
    )
    return store_loans(db, build_loans(db, approved, order="event_id")), outcomes
