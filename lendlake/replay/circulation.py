"""Compute the loans that sequential processing of the desk log would produce, using fixed-point iteration.

The return that closes each loan is known in advance, so events depend on each other only through member block
status. The replay estimates that status, initially from the stored loans alone, evaluates all checkouts and
serves all queues against the estimate, and derives the next estimate from the resulting loans.

Each decision depends only on earlier ones, so every pass extends the correct prefix of the log, and a fixed point
is the exact result. A loan cannot block a member before it is due, and each member's few short loans are resolved
sequentially within a pass. Each pass therefore advances by at least a week, or by the handover loan period if that
is shorter, regardless of log size. Passes after the first are incremental: they process only members who just
gained or lost a loan that becomes overdue, and books affected by a changed block status or checkout.
"""

import logging
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from lendlake import policy
from lendlake.operators.grouping import union_by_name
from lendlake.operators.intervals import count_active_spans
from lendlake.operators.joins import skew_safe_join, semi_join
from lendlake.replay import walk
from lendlake.replay.log import LOAN_COLUMNS, DeskLog, read_log
from lendlake.replay.queues import (
    MAX_STEPS_PER_CHUNK,
    serve_long_queues,
    serve_queues,
    apply_walker,
)
from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import DESK_EVENTS
from lendlake.sources.scratch import stage

log = logging.getLogger(__name__)

# Members with at most this many candidate loans have too few block status changes for join fan-out to matter.
BUSY_MEMBER_LOAN_THRESHOLD = 16


def circulation_replay(
    spark: SparkSession,
    source: Source,
    events: Feed = None,
    loan_days: int = policy.LOAN_DAYS,
    leg_steps: int = MAX_STEPS_PER_CHUNK,
) -> DataFrame:
    """Rebuild loans by applying the lending rules to the desk log in event-time order.

    A checkout is granted unless the member has an overdue loan at that time. A return closes the copy's open loans
    and hands the copy to the longest-waiting unblocked member. Returns one row per loan opened, with its ``origin``:
    'checkout' or 'reservation'. ``leg_steps`` limits the steps per book in one task and does not affect the result.
    """
    db = open_library(spark, source)
    desk_log = read_log(db, read_feed(db, DESK_EVENTS, events), loan_days)
    reservers = stage(_build_reservers(desk_log))
    tracked_reservers = reservers.filter(~col("inquire")).select("book_id", "member_id")
    status_lookups = (
        reservers.filter("inquire")
        .join(desk_log.returns, "book_id")
        .select("book_id", "member_id", "at")
    )
    query_points = union_by_name([desk_log.checkouts, stage(status_lookups)])
    serve = (
        serve_queues
        if _estimate_max_steps(reservers) <= leg_steps
        else partial(serve_long_queues, leg_steps=leg_steps)
    )

    estimate = _sweep_overdue_counts(query_points, desk_log.stored_loans)
    affected_members = affected_books = handovers = None
    for pass_number in count(1):
        new_handovers = serve(
            _build_timeline(desk_log, estimate, tracked_reservers, affected_books)
        )
        if handovers is None:
            handovers = new_handovers
        else:
            changed_handovers = _symmetric_difference(
                *(
                    df.filter(_becomes_overdue())
                    for df in (
                        _filter_by_keys(handovers, affected_books),
                        new_handovers,
                    )
                )
            )
            affected_members = union_by_name(
                [affected_members, changed_handovers.select("member_id")]
            ).distinct()
            affected_members, handovers = _stage_all(
                affected_members,
                _replace_by_keys(handovers, affected_books, new_handovers),
            )
            if affected_members.isEmpty():
                break

        loans = union_by_name(
            df.select(*LOAN_COLUMNS) for df in (desk_log.stored_loans, handovers)
        ).filter(_becomes_overdue())
        loans, previous_counts = _filter_and_stage(affected_members, loans, estimate)
        loans = loans.unionByName(
            _get_granted_checkouts(previous_counts)
            .filter("not is_short")
            .select(*LOAN_COLUMNS)
        )
        affected_points = previous_counts.filter(isnull("change")).select(
            *query_points.columns
        )
        new_counts = _sweep_overdue_counts(
            affected_points,
            loans.unionByName(_resolve_short_loans(affected_points, loans)),
        )
        changed_outcomes = stage(
            _symmetric_difference(
                _get_pass_outcomes(previous_counts), _get_pass_outcomes(new_counts)
            )
        )
        if changed_outcomes.isEmpty():
            break
        estimate = (
            new_counts
            if affected_members is None
            else _replace_by_keys(estimate, affected_members, new_counts)
        )
        # Stage the estimate so that later reads do not recompute the replacements from all earlier passes.
        estimate, affected_books = _stage_all(
            estimate, _find_affected_books(desk_log, changed_outcomes)
        )
        affected_members = changed_outcomes.filter(
            _becomes_overdue() & ~col("is_short")
        ).select("member_id")

    log.info("the replay settled after %d passes", pass_number)
    return _resolve_loan_events(
        desk_log.events,
        _get_granted_checkouts(estimate)
        .select(*LOAN_COLUMNS)
        .unionByName(handovers.select(*LOAN_COLUMNS)),
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows matching ``keys``, a DataFrame of distinct members, books or positions."""
    return df.join(keys, keys.columns, "left_semi")


def _stage_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


def _filter_and_stage(keys: DataFrame | None, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame by ``keys`` and stage it for reuse. A no-op on the first pass, when ``keys`` is None."""
    return (
        list(dfs)
        if keys is None
        else _stage_all(*(_filter_by_keys(df, keys).hint("rebalance") for df in dfs))
    )


def _replace_by_keys(
    df: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    return df.join(keys, keys.columns, "left_anti").unionByName(replacements)


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of two deduplicated DataFrames."""
    return (
        before.unionByName(after)
        .groupBy(*before.columns)
        .count()
        .filter(col("count") == 1)
        .drop("count")
    )


def _find_affected_books(desk_log: DeskLog, outcomes: DataFrame) -> DataFrame:
    """Find books reserved by a member with a status change in ``outcomes``, or whose return closes a checkout in it."""
    members = outcomes.dropna(subset="action").select("member_id").distinct()
    close_positions = outcomes.select(col("closed_at").alias("at")).distinct()
    return (
        union_by_name(
            [
                _filter_by_keys(desk_log.reservations, members),
                _filter_by_keys(desk_log.returns, close_positions),
            ]
        )
        .select("book_id")
        .distinct()
    )


def _becomes_overdue() -> Column:
    """Return whether a loan becomes overdue before it is closed. Only these loans affect block status."""
    overdue_from = col("overdue_from")
    return overdue_from.isNotNull() & (
        isnull("closed_at") | (overdue_from < col("closed_at"))
    )


def _resolve_short_loans(query_points: DataFrame, other_loans: DataFrame) -> DataFrame:
    """Return the short checkouts that become overdue and are not blocked by ``other_loans`` or by each other."""
    short_checkouts = query_points.filter(col("is_short") & _becomes_overdue()).select(
        *LOAN_COLUMNS
    )
    if short_checkouts.isEmpty():
        return short_checkouts.limit(0)
    overdue_counts = _sweep_overdue_counts(
        short_checkouts.withColumn("book_id", lit(0)),
        semi_join(other_loans, short_checkouts, "member_id"),
    )
    unblocked = overdue_counts.filter(isnull("change") & (col("active") == 0)).select(
        *walk.CHECKOUT_COLUMNS
    )
    return apply_walker(unblocked, walk.walk_checkouts, walk.CHECKOUT_COLUMNS)


def _build_reservers(desk_log: DeskLog) -> DataFrame:
    """Return one row per book and reserving member, with ``inquire`` set if block status must be looked up.

    A queue normally tracks every change in a member's block status. For an institution with many reservations
    and frequent changes, that join would fan out to one row per book and change, so the queue instead looks up the
    status at each of the book's ``returns``. ``loans`` is an upper bound on the member's loan count.
    """
    candidate_loans = union_by_name(
        df.select("member_id")
        for df in (desk_log.stored_loans, desk_log.checkouts, desk_log.reservations)
    )
    pairs = desk_log.reservations.groupBy("book_id", "member_id").agg(
        F.count("*").alias("reservations")
    )
    pairs = skew_safe_join(
        pairs,
        candidate_loans.groupBy("member_id").agg(F.count("*").alias("loans")),
        "member_id",
    )
    pairs = skew_safe_join(
        pairs,
        desk_log.returns.groupBy("book_id").agg(F.count("*").alias("returns")),
        "book_id",
    )
    return pairs.withColumn(
        "inquire", col("loans") > greatest("returns", lit(BUSY_MEMBER_LOAN_THRESHOLD))
    )


def _estimate_max_steps(reservers: DataFrame) -> int:
    """Return an upper bound on any book's timeline length in any pass. A loan changes block status at most twice."""
    status_steps = when(col("inquire"), col("returns")).otherwise(2 * col("loans"))
    step_count = F.sum(col("reservations") + status_steps) + F.max("returns")
    (max_steps,) = (
        reservers.groupBy("book_id")
        .agg(step_count.alias("steps"))
        .agg(F.max("steps"))
        .first()
    )
    return max_steps or 0


def _sweep_overdue_counts(query_points: DataFrame, loans: DataFrame) -> DataFrame:
    """Count each member's overdue ``loans`` at every query point and wherever the count changes.

    Rows with a null ``change`` are query points: status lookups if they have a ``book_id``, otherwise checkouts.
    """
    overdue_spans = loans.dropna(subset="member_id").withColumnsRenamed(
        {"overdue_from": "start", "closed_at": "end"}
    )
    return count_active_spans(
        query_points, overdue_spans, "member_id", time="at", tiebreak="book_id"
    )


def _block_status_action() -> Column:
    return when(col("active") == 0, walk.UNBLOCK).otherwise(walk.BLOCK).alias("action")


def _get_block_status_changes(overdue_counts: DataFrame) -> DataFrame:
    """Return the positions at which members become blocked or unblocked."""
    active, change = col("active"), col("change")
    return overdue_counts.filter(
        (change != 0) & ((active == 0) | (active == change))
    ).select("member_id", "at", _block_status_action())


def _get_granted_checkouts(overdue_counts: DataFrame) -> DataFrame:
    """Return the checkouts made while the member has no overdue loans."""
    return overdue_counts.filter(
        isnull("change") & isnull("book_id") & (col("active") == 0)
    ).select(*LOAN_COLUMNS, "is_short")


def _get_pass_outcomes(overdue_counts: DataFrame) -> DataFrame:
    """Return everything the next pass depends on: status changes (rows with an ``action``) and granted checkouts."""
    return union_by_name(
        [
            _get_block_status_changes(overdue_counts),
            _get_granted_checkouts(overdue_counts),
        ]
    )


def _build_timeline(
    desk_log: DeskLog,
    overdue_counts: DataFrame,
    tracked_reservers: DataFrame,
    books: DataFrame | None,
) -> DataFrame:
    """Build the timeline of queue steps for ``books``, or for all books on the first pass."""
    lookup_results = overdue_counts.dropna(subset="book_id").select(
        "book_id", "member_id", "at", _block_status_action()
    )
    steps = union_by_name(
        [desk_log.reservations.withColumn("action", lit(walk.RESERVE)), lookup_results]
    )
    tracked_reservers, returns = _filter_and_stage(
        books, tracked_reservers, desk_log.returns
    )
    close_positions = union_by_name(
        [desk_log.stored_loans, _get_granted_checkouts(overdue_counts)]
    ).select(col("closed_at").alias("at"))
    if books is not None:
        steps = _filter_by_keys(steps, books)
        close_positions = skew_safe_join(
            close_positions, returns.select("at"), "at", how="left_semi"
        )
    close_positions = close_positions.distinct().withColumn("closes_loan", lit(1))
    returns = returns.join(close_positions, "at", "left").withColumn(
        "action", lit(walk.RETURN)
    )
    return union_by_name(
        [
            steps,
            tracked_reservers.join(
                _get_block_status_changes(overdue_counts), "member_id"
            ),
            returns,
        ]
    )


def _resolve_loan_events(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Map the loans' log positions back to events and timestamps."""
    return_dates = events.select(
        col("at").alias("closed_at"), col("ts").alias("actualreturndate")
    )
    return (
        loans.join(events.drop("member_id"), "at")
        .join(return_dates, "closed_at", "left")
        .select(
            "event_id",
            when(col("kind") == policy.RETURN, "reservation")
            .otherwise("checkout")
            .alias("origin"),
            "member_id",
            "copy_id",
            col("ts").alias("borrowdate"),
            "expectedreturndate",
            "actualreturndate",
        )
    )
