"""Delivery health metrics for the desk event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from lendlake import policy
from lendlake.functions.clock import MICROSECONDS_PER_MINUTE, microseconds_between
from lendlake.rules.events import with_validity
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import DESK_EVENTS


def desk_feed_health(
    spark: SparkSession, source: Source, events: Feed = None, late_minutes: int = 60
) -> DataFrame:
    """Count events, redeliveries, invalid events and events over ``late_minutes`` late, by first arrival date.

    ``unusable`` counts the events that the circulation stream rejects as invalid: those with no timestamp
    (``undated``), an unrecognized type (``unknown_kind``), or a missing required member, book or copy. The stream
    applies valid events on arrival, so a day with many late events should be replayed.
    """
    db = open_library(spark, source)
    deduplicated_events = (
        read_feed(db, DESK_EVENTS, events)
        .groupBy(
            "event_id", "ts", "kind", "member_id", "book_id", "copy_id", "received_ts"
        )
        .agg(count("*").alias("deliveries"))
    )
    delay_micros = microseconds_between(col("ts"), col("received_ts"))
    return (
        with_validity(db, deduplicated_events)
        .groupBy(col("received_ts").cast("date").alias("arrival_day"))
        .agg(
            count("*").alias("events"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            count_if(~col("is_valid")).alias("unusable"),
            count_if(isnull("ts")).alias("undated"),
            (count("*") - count_if(col("kind").isin(*policy.EVENT_KINDS))).alias(
                "unknown_kind"
            ),
            count_if(delay_micros > late_minutes * MICROSECONDS_PER_MINUTE).alias(
                "late"
            ),
            (F.max(delay_micros) / MICROSECONDS_PER_MINUTE).alias(
                "longest_delay_minutes"
            ),
        )
    )
