"""Streaming alerts for checkouts that are not returned by their due time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from lendlake import policy
from lendlake.operators.grouping import union_by_name
from lendlake.operators.intervals import with_next_event_time
from lendlake.operators.joins import semi_join
from lendlake.sources.feeds import Feed, stream_feed
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import DESK_EVENTS
from lendlake.sources.scratch import stage
from lendlake.sources.snapshots import Snapshot, Tables
from lendlake.sources.table import Table
from lendlake.sources.targets import Target, open_target
from lendlake.streaming.runner import min_event_time, fold_stream

_CHECKOUT_COLUMNS = ("event_id", "member_id", "copy_id", "expectedreturndate", "ts")
_WATCHED_CHECKOUTS_SCHEMA = (
    "event_id bigint, member_id bigint, copy_id bigint, expectedreturndate timestamp_ntz, ts timestamp_ntz, "
    "returned_at timestamp_ntz"
)
_STATE_SCHEMAS = {
    "alerts": _WATCHED_CHECKOUTS_SCHEMA,
    "not_yet_due": _WATCHED_CHECKOUTS_SCHEMA,
    "copy_returns": "copy_id bigint, ts timestamp_ntz",
    "alert_clock": "ts timestamp_ntz",
}


def stream_overdue_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an alert for every checkout not returned by its due time, with its actual return time if known.

    Due times are compared with the maximum event time seen. A late-arriving on-time return retracts its alert.
    """
    db = open_library(spark, source)
    feed = stream_feed(db, DESK_EVENTS, events, files_per_batch).select(
        *_CHECKOUT_COLUMNS, "kind"
    )
    return fold_stream(
        feed,
        open_target(db, target),
        "alerts",
        partial(_create_initial_tables, spark),
        _update_alerts,
        interval,
    ).drop("ts")


def _create_initial_tables(spark: SparkSession) -> Tables:
    return {name: Table.empty(spark, schema) for name, schema in _STATE_SCHEMAS.items()}


def _update_alerts(current: Snapshot, events: DataFrame) -> Tables:
    """Evaluate checkouts that are new, have become due, or whose copy is returned in this batch."""
    alerts, not_yet_due, returns = (
        current.table(name) for name in ("alerts", "not_yet_due", "copy_returns")
    )
    max_ts_df = (
        current.read("alert_clock")
        .unionByName(events.select("ts"))
        .agg(F.max("ts").alias("ts"))
    )
    is_due = col("expectedreturndate") < max_ts_df.scalar()
    batch_returns = (
        events.filter(col("kind") == policy.RETURN).select("copy_id", "ts").dropna()
    )

    batch_checkouts = events.filter(col("kind") == policy.CHECKOUT).dropna(
        subset=["ts", "copy_id", "expectedreturndate"]
    )
    min_ts = min_event_time(events)
    candidates = union_by_name([alerts.rows, not_yet_due.rows]).filter(
        isnull("returned_at") | (col("returned_at") > min_ts)
    )
    to_recheck = stage(
        union_by_name(
            [
                semi_join(candidates, batch_returns, "copy_id"),
                not_yet_due.rows.filter(is_due),
            ]
        )
    )
    checkouts = (
        union_by_name([batch_checkouts, to_recheck])
        .select(*_CHECKOUT_COLUMNS)
        .distinct()
    )
    # A return may arrive before its checkout, but has a later event time. Tracked checkouts store their first return.
    recent_returns = stage(
        semi_join(returns.rows.filter(col("ts") >= min_ts), events, "copy_id")
    )
    known_returns = to_recheck.select(
        "copy_id", col("returned_at").alias("ts")
    ).dropna()
    all_returns = union_by_name([batch_returns, recent_returns, known_returns])
    checkouts = with_next_event_time(
        checkouts.withColumn("is_due", is_due),
        all_returns,
        "copy_id",
        "ts",
        tiebreak="event_id",
        name="returned_at",
    )

    # Further returns can only make returned_at earlier, so checkouts returned on time can be evicted from state.
    open_or_late = checkouts.filter(
        isnull("returned_at") | (col("returned_at") > col("expectedreturndate"))
    )
    processed_keys = checkouts.select("event_id", "ts")
    return {
        "alerts": alerts.delete(processed_keys).insert(
            open_or_late.filter("is_due").drop("is_due")
        ),
        "not_yet_due": not_yet_due.delete(processed_keys).insert(
            open_or_late.filter(~col("is_due")).drop("is_due")
        ),
        "copy_returns": returns.insert(batch_returns.subtract(recent_returns)),
        "alert_clock": max_ts_df,
    }
