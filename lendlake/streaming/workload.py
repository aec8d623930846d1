"""Streaming aggregation of hourly desk workload.

Processed events are tracked in a Parquet table that is published together with the counts, so redelivered events and
replayed micro-batches are not double-counted. A duplicate has the same timestamp as the original, so each micro-batch
reads only its own time range from that table, and Spark keeps no streaming state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lendlake import policy
from lendlake.functions.clock import start_of_hour
from lendlake.operators.joins import filter_to_batch_range, filter_new_rows
from lendlake.sources.feeds import Feed, stream_feed
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import DESK_EVENTS
from lendlake.sources.scratch import stage
from lendlake.sources.snapshots import Snapshot, Tables
from lendlake.sources.table import Table, join_on_keys
from lendlake.sources.targets import Target, open_target
from lendlake.streaming.runner import fold_stream

_KEY = ["employee_id", "hour_start"]
_KIND_BY_COUNT_COLUMN = {f"{kind}_count": kind for kind in policy.EVENT_KINDS}
_COUNTED_EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz"
_WORKLOAD_SCHEMA = "employee_id bigint, hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in _KIND_BY_COUNT_COLUMN
)


def stream_desk_workload(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain checkout, return and reservation counts per librarian and clock hour, for staff planning.

    Each event is counted once, in its event-time hour, however late it arrives, so no watermark is used.
    """
    db = open_library(spark, source)
    feed = stream_feed(db, DESK_EVENTS, events, files_per_batch).select(
        "event_id", "ts", "kind", "employee_id"
    )
    valid_events = feed.filter(
        col("kind").isin(*policy.EVENT_KINDS) & col("ts").isNotNull()
    )
    return fold_stream(
        valid_events,
        open_target(db, target),
        "workload",
        partial(_create_initial_tables, spark),
        _count,
        interval,
    )


def _create_initial_tables(spark: SparkSession) -> Tables:
    return {
        "workload": Table.empty(spark, _WORKLOAD_SCHEMA),
        "counted": Table.empty(spark, _COUNTED_EVENTS_SCHEMA),
    }


def _count(current: Snapshot, events: DataFrame) -> Tables:
    workload = current.table("workload")
    counted_events = current.table("counted")
    new_events = stage(
        filter_new_rows(events.distinct(), counted_events.rows, "event_id", "ts")
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(name)
        for name, kind in _KIND_BY_COUNT_COLUMN.items()
    ]
    batch_counts = stage(
        new_events.withColumn("hour_start", start_of_hour(col("ts")))
        .groupBy(_KEY)
        .agg(*count_exprs)
    )
    existing_counts = join_on_keys(
        filter_to_batch_range(workload.rows, batch_counts, "hour_start"),
        batch_counts.select(_KEY),
        "left_semi",
    )
    totals = (
        batch_counts.unionByName(existing_counts)
        .groupBy(_KEY)
        .agg(*(F.sum(name).alias(name) for name in _KIND_BY_COUNT_COLUMN))
    )
    return {
        "workload": workload.upsert(stage(totals), *_KEY),
        "counted": counted_events.insert(new_events.select("event_id", "ts")),
    }
