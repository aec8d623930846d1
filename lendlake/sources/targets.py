"""Resolve and validate job output locations."""

import os
from uuid import uuid4

from lendlake.sources.library import Library
from lendlake.sources.scratch import get_shared_folder
from lendlake.sources.snapshots import ConflictError, SnapshotFolder, Tables

Target = str | os.PathLike | None


def open_target(
    db: Library, target: Target, *, may_advance_source: bool = False
) -> SnapshotFolder:
    """Open the output folder, defaulting to a new one in the cluster's shared folder if ``target`` is None.

    A target within the input folder is rejected. Jobs that modify the stored tables can set ``may_advance_source``
    to append a snapshot to an existing snapshot folder; exports are always read-only.
    """
    if target is None:
        return SnapshotFolder(
            db.spark, f"{get_shared_folder(db.spark).path}/output-{uuid4().hex}"
        )
    snapshots = SnapshotFolder(db.spark, target)
    is_in_source = db.folder is not None and snapshots.folder.is_within(db.folder)
    if is_in_source and not (may_advance_source and snapshots.latest is not None):
        raise ValueError(
            f"the target {snapshots.folder.path} must lie outside the input folder"
        )
    return snapshots


def require_up_to_date(db: Library, snapshots: SnapshotFolder) -> None:
    """Raise ``ConflictError`` if the target has snapshots and ``db`` is not based on the latest one."""
    if snapshots.latest is not None and not db.is_from(snapshots.latest):
        raise ConflictError(
            f"{snapshots.folder.path} holds changes that the source lacks, the last being "
            f"'{snapshots.latest.change}'; continue from that folder or choose a new target"
        )


def tables_to_publish(db: Library, snapshots: SnapshotFolder) -> Tables:
    """Return all stored tables for the first snapshot, and only the edited tables for later ones."""
    return db.tables() if snapshots.latest is None else db.edited
