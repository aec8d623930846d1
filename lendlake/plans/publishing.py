"""Exactly-once publishing for jobs that modify the stored tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from lendlake.functions.clock import TimestampLike, to_datetime
from lendlake.rules.deliveries import mark_messages_applied
from lendlake.sources.feeds import fingerprint
from lendlake.sources.library import Library
from lendlake.sources.location import signature
from lendlake.sources.schemas import TABLES, Schema
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.snapshots import Snapshot
from lendlake.sources.targets import (
    Target,
    open_target,
    require_up_to_date,
    tables_to_publish,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeResult:
    """The result of a change: the updated tables, a report, and the rejected rows with their ``reason``."""

    db: Library
    report: DataFrame | None = None
    rejects: DataFrame | None = None


def publish_once(
    db: Library,
    target: Target,
    change_key: str,
    apply_change: Callable[[], ChangeResult],
) -> Snapshot:
    """Apply a change and publish the tables, ``report`` and ``rejects`` as a single snapshot.

    ``change_key`` is an idempotency key: if the target already has a snapshot for it, that snapshot is returned and
    the change is not reapplied. A job can therefore be retried with the same arguments regardless of where it stopped.
    """
    snapshots = open_target(db, target, may_advance_source=True)
    if (existing := snapshots.find(change_key)) is not None:
        log.info(
            "'%s' is already version %d of %s",
            change_key,
            existing.version,
            existing.folder.path,
        )
        return existing
    require_up_to_date(db, snapshots)
    with scratch_scope():
        result = apply_change()
        outputs = {"report": result.report, "rejects": result.rejects}
        return snapshots.publish(
            {**tables_to_publish(result.db, snapshots), **outputs}, change_key
        )


def build_idempotency_key(
    action: str, *batches: DataFrame, as_of: TimestampLike | None = None
) -> str:
    """Build a deterministic key from the action, batch contents and ``as_of``, so retries produce the same key."""
    as_of_suffix = "" if as_of is None else f" as of {to_datetime(as_of)}"
    return f"{action}{as_of_suffix}: {'; '.join(map(fingerprint, batches))}"


def origin(db: Library) -> str:
    """Identify the table state, to key changes that have no feed. Exports are identified by their file signature."""
    if db.folder is None or db.edited:
        return f"unsaved tables {uuid4().hex}"
    if db.version is None:
        return f"{db.folder.path} with files {signature(db.folder / f'{name}.parquet' for name in TABLES)}"
    return f"{db.folder.path} at version {db.version}"


def finalize_batch(
    db: Library, feed_schema: Schema, report: DataFrame, validated_df: DataFrame
) -> ChangeResult:
    """Collect the messages with a ``reason`` as rejects and mark the rest as applied.

    Rejected messages are not marked, so a later run can reprocess them once the cause is fixed.
    """
    rejects = validated_df.dropna(subset="reason").select(
        *feed_schema.columns, "reason"
    )
    return ChangeResult(
        mark_messages_applied(db, feed_schema, validated_df.filter(isnull("reason"))),
        report,
        rejects,
    )
