"""Streaming screening of checkouts against the stored loans that were overdue at checkout time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from lendlake import policy
from lendlake.functions.clock import next_microsecond
from lendlake.functions.loans import is_open
from lendlake.operators.intervals import count_active_spans
from lendlake.operators.joins import skew_safe_join, semi_join
from lendlake.sources.feeds import Feed, stream_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import DESK_EVENTS
from lendlake.sources.scratch import stage
from lendlake.sources.snapshots import Snapshot, Tables
from lendlake.sources.table import Table
from lendlake.sources.targets import Target, open_target
from lendlake.streaming.runner import min_event_time, fold_stream

_CHECKOUT_COLUMNS = ("event_id", "member_id", "ts")
_DECISIONS_SCHEMA = "event_id bigint, member_id bigint, ts timestamp_ntz, overdue_loans bigint, accepted boolean"


def stream_checkout_screening(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a decision per checkout, based on how many of the member's stored loans were overdue at that time.

    Decisions use event time: a late-arriving return that happened before a checkout updates that checkout's decision.
    """
    db = open_library(spark, source)
    feed = stream_feed(db, DESK_EVENTS, events, files_per_batch)
    loan_events = feed.filter(
        col("kind").isin(policy.CHECKOUT, policy.RETURN) & col("ts").isNotNull()
    )
    loan_events = loan_events.select(*_CHECKOUT_COLUMNS, "kind", "borrow_id")
    return fold_stream(
        loan_events,
        open_target(db, target),
        "decisions",
        partial(_create_initial_tables, db),
        _screen_batch,
        interval,
    )


def _create_initial_tables(db: Library) -> Tables:
    loans = db.borrows.filter(is_open()).dropna(
        subset=["member_id", "expectedreturndate"]
    )
    return {
        "watched_loans": loans.select(
            "id", "member_id", "expectedreturndate", "actualreturndate"
        ),
        "decisions": Table.empty(db.spark, _DECISIONS_SCHEMA),
    }


def _screen_batch(current: Snapshot, moves: DataFrame) -> Tables:
    decisions = current.table("decisions")
    returned_loans = stage(
        _get_newly_returned_loans(current.read("watched_loans"), moves)
    )
    loans = current.table("watched_loans").upsert(returned_loans, "id")

    earliest_returns = returned_loans.groupBy("member_id").agg(
        F.min("actualreturndate").alias("cleared_at")
    )
    recent_decisions = decisions.rows.filter(col("ts") >= min_event_time(moves))
    stale_decisions = skew_safe_join(
        recent_decisions, earliest_returns, "member_id"
    ).filter(col("ts") >= col("cleared_at"))
    new_checkouts = moves.filter(
        (col("kind") == policy.CHECKOUT) & col("member_id").isNotNull()
    )
    checkouts = stage(
        new_checkouts.select(*_CHECKOUT_COLUMNS)
        .unionByName(stale_decisions.select(*_CHECKOUT_COLUMNS))
        .distinct()
    )
    # Redelivered events keep their timestamp, so including ts in the upsert key limits the scan to recent files.
    return {
        "watched_loans": loans,
        "decisions": decisions.upsert(
            _decide_checkouts(checkouts, loans.rows), "event_id", "ts"
        ),
    }


def _get_newly_returned_loans(loans: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the loans whose earliest known return is in this batch, with ``actualreturndate`` set to that time."""
    returns = moves.filter(col("kind") == policy.RETURN)
    earliest_returns = returns.groupBy(col("borrow_id").alias("id")).agg(
        F.min("ts").alias("ts")
    )
    return (
        loans.join(earliest_returns, "id")
        .filter(is_open() | (col("ts") < col("actualreturndate")))
        .withColumn("actualreturndate", col("ts"))
        .drop("ts")
    )


def _decide_checkouts(checkouts: DataFrame, loans: DataFrame) -> DataFrame:
    overdue_spans = semi_join(loans, checkouts, "member_id").select(
        "member_id",
        next_microsecond(col("expectedreturndate")).alias("start"),
        col("actualreturndate").alias("end"),
    )
    overdue_counts = count_active_spans(
        checkouts, overdue_spans, "member_id", time="ts", tiebreak="event_id"
    )
    return overdue_counts.filter(isnull("change")).select(
        *_CHECKOUT_COLUMNS,
        col("active").alias("overdue_loans"),
        (col("active") == 0).alias("accepted")
    )
