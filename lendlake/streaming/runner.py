"""Apply a stream to stored tables, publishing one snapshot per micro-batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendlake.sources.scratch import scratch_scope, stage
from lendlake.sources.snapshots import Snapshot, SnapshotFolder, Tables
from lendlake.sources.table import Table


def fold_stream(
    stream: DataFrame,
    snapshots: SnapshotFolder,
    table_name: str,
    initial: Callable[[], Tables],
    advance: Callable[[Snapshot, DataFrame], Tables],
    interval: str | None,
) -> DataFrame:
    """Publish ``advance(latest snapshot, rows)`` for each micro-batch, and return the main table, ``table_name``.

    If that table does not exist, the ``initial`` tables are published first; otherwise the stream resumes from the
    folder's checkpoint. Without an ``interval`` it stops once it has caught up; with one it runs until stopped.

    ``advance`` must be idempotent: rows it has already processed must leave the tables unchanged. After a crash
    Spark replays the last micro-batch even if it was published, and the feeds also contain duplicates.
    """
    if snapshots.latest is None or table_name not in snapshots.latest:
        with scratch_scope():
            snapshots.publish(
                initial(), f"start the stream into {table_name}", remember=False
            )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Reload the batch in the caller's session to get size statistics and adaptive query execution.
            rows = stage(batch, snapshots.spark)
            snapshots.publish(
                advance(snapshots.latest, rows),
                f"micro-batch {batch_id} into {table_name}",
                remember=False,
            )

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{snapshots.folder.path}/_streams/{table_name}")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return snapshots.latest.read(table_name)


def upsert_stream(
    updates: DataFrame,
    snapshots: SnapshotFolder,
    table_name: str,
    key_columns: list[str],
    interval: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into a stored table on ``key_columns``, and return that table."""
    return fold_stream(
        updates,
        snapshots,
        table_name,
        initial=lambda: {table_name: Table.empty(snapshots.spark, updates.schema)},
        advance=lambda current, rows: {
            table_name: current.table(table_name).upsert(rows, *key_columns)
        },
        interval=interval,
    )


def min_event_time(batch: DataFrame) -> Column:
    """Return the batch's minimum ``ts`` as a literal, so that predicate pushdown can skip older Parquet files."""
    (min_ts,) = batch.agg(F.min("ts").cast("string")).first()
    return lit(min_ts).cast("timestamp_ntz")
