"""Streaming aggregates of the desk feed: copy availability and reservation queue lengths.

Late events are never dropped, so neither stream has a watermark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lendlake import policy
from lendlake.operators.joins import semi_join
from lendlake.sources.feeds import Feed, stream_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import DESK_EVENTS
from lendlake.sources.scratch import stage
from lendlake.sources.snapshots import Snapshot, Tables
from lendlake.sources.targets import Target, open_target
from lendlake.streaming.runner import fold_stream, upsert_stream

_WAITING_KEY = ["book_id", "member_id"]


def stream_availability(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each copy's availability from its latest checkout or return. Late events never override newer ones.

    This feeds the catalogue's live display. Spark's state store holds one row per copy.
    """
    db = open_library(spark, source)
    kind = col("kind")
    availability = when(kind == policy.CHECKOUT, policy.CHECKED_OUT).when(
        kind == policy.RETURN, policy.ON_SHELF
    )
    latest_availability = (
        stream_feed(db, DESK_EVENTS, events, files_per_batch)
        .select("copy_id", "ts", "event_id", availability.alias("availability"))
        .dropna()
        .groupBy("copy_id")
        .agg(F.max(struct("ts", "event_id", "availability")).alias("latest"))
        .select("copy_id", "latest.availability", "latest.ts", "latest.event_id")
        .withColumnsRenamed({"ts": "last_ts", "event_id": "last_event_id"})
    )
    return upsert_stream(
        latest_availability,
        open_target(db, target),
        "availability",
        ["copy_id"],
        interval,
    )


def stream_reservation_queues(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each book's number of waiting members and the head of its queue, starting from ``reserves``.

    Queue entries are stored one row per book and member, so a hot key never becomes one large state value.
    """
    db = open_library(spark, source)
    feed = stream_feed(db, DESK_EVENTS, events, files_per_batch)
    reservations = feed.filter(col("kind") == policy.RESERVE).select(
        *_WAITING_KEY, col("ts").alias("reservationdate")
    )
    init_tables = partial(_create_initial_tables, db)
    return fold_stream(
        reservations,
        open_target(db, target),
        "queues",
        init_tables,
        _update_queues,
        interval,
    )


def _create_initial_tables(db: Library) -> Tables:
    entries = stage(_get_earliest_entries(db.reserves))
    return {
        "waiting": entries.select(_WAITING_KEY),
        "queues": _aggregate_queues(entries.withColumn("joined", lit(1))),
    }


def _update_queues(current: Snapshot, reservations: DataFrame) -> Tables:
    waiting = current.table("waiting")
    queues = current.table("queues")
    already_waiting = semi_join(waiting.rows, reservations, *_WAITING_KEY).withColumn(
        "joined", lit(0)
    )
    entries = stage(
        _get_earliest_entries(reservations)
        .join(already_waiting, _WAITING_KEY, "left")
        .fillna(1, "joined")
    )
    existing_queues = queues.rows.join(
        entries.select("book_id").distinct(), "book_id", "left_semi"
    ).select(
        "book_id",
        col("head_member_id").alias("member_id"),
        col("waiting_since").alias("reservationdate"),
        col("waiting_members").alias("joined"),
    )
    return {
        "waiting": waiting.insert(
            entries.filter(col("joined") == 1).select(_WAITING_KEY)
        ),
        "queues": queues.upsert(
            stage(_aggregate_queues(entries.unionByName(existing_queues))), "book_id"
        ),
    }


def _get_earliest_entries(reservations: DataFrame) -> DataFrame:
    """Return the earliest date per book and member. The struct makes nulls sort first instead of being ignored."""
    earliest = F.min(struct("reservationdate")).reservationdate
    return (
        reservations.dropna(subset=_WAITING_KEY)
        .groupBy(_WAITING_KEY)
        .agg(earliest.alias("reservationdate"))
    )


def _aggregate_queues(entries: DataFrame) -> DataFrame:
    head = F.min(struct("reservationdate", "member_id"))
    return entries.groupBy("book_id").agg(
        F.sum("joined").alias("waiting_members"),
        head.member_id.alias("head_member_id"),
        head.reservationdate.alias("waiting_since"),
    )
