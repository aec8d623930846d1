"""Deduplicate messages across batches and jobs so that each is applied exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendlake.operators.joins import filter_new_rows
from lendlake.sources.library import Library
from lendlake.sources.schemas import APPLIED_MESSAGES, Schema


def filter_unapplied_messages(
    db: Library, feed: Schema, messages: DataFrame
) -> DataFrame:
    """Deduplicate a batch and drop messages that were already applied. Redeliveries can arrive days later."""
    message_log = db.table(APPLIED_MESSAGES.name)
    if message_log.is_written and not message_log.paths:
        return messages.distinct()
    applied_ids = message_log.rows.filter(col("feed") == feed.name).select(
        col("message_id").alias(feed.key)
    )
    return filter_new_rows(messages.distinct(), applied_ids, feed.key)


def mark_messages_applied(db: Library, feed: Schema, messages: DataFrame) -> Library:
    """Record messages as applied. The log entries are published atomically with the resulting table changes."""
    log_entries = messages.select(
        col(feed.key).alias("message_id"), lit(feed.name).alias("feed")
    )
    return db.insert(APPLIED_MESSAGES.name, log_entries)
