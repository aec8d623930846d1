"""Publish multiple Parquet tables atomically.

A book return changes four tables, but Spark commits one folder at a time. Jobs therefore write to new folders
and then commit a small manifest that lists them::

    data/<version>-<attempt>/<table>.parquet/    immutable data files
    _manifests/<version>.json                    the files of each table, and the changes applied so far

A job that stops before writing its manifest publishes nothing. Each folder supports one writer at a time. External
files are recorded with a signature, so reading a table fails if its source export has been replaced.
"""

import json
import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.location import Location, OwnedFolder, read_parquet, signature
from lendlake.sources.table import Table

log = logging.getLogger(__name__)

# Tables to publish, by name. A DataFrame is written in full, and None drops the table.
Tables = Mapping[str, Table | DataFrame | None]


class ConflictError(RuntimeError):
    """Publishing would overwrite another job's change, or files that a snapshot depends on have changed."""


@dataclass(frozen=True)
class Snapshot:
    """A published set of tables, with the ``change`` that produced it and the version of each ``applied`` change."""

    folder: Location
    version: int
    change: str
    applied: Mapping[str, int]
    tables: Mapping[str, Mapping]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def is_intact(self, name: str) -> bool:
        """Return whether a table's external files are unchanged since it was published."""
        entry = self.tables[name]
        return entry["signature"] == signature(
            Location(self.folder.spark, path) for path in entry["outside"]
        )

    def table(self, name: str) -> Table:
        """Load a table from the snapshot for editing and republishing."""
        entry = self.tables[name]
        if not self.is_intact(name):
            raise ConflictError(
                f"{name} in version {self.version} of {self.folder.path} relies on files that have changed since, "
                f"at or beside {entry['outside'][0]}"
            )
        paths = (
            *entry["outside"],
            *(f"{self.folder.path}/{path}" for path in entry["own"]),
        )
        return Table(
            read_parquet(
                self.folder.spark, paths, StructType.fromJson(entry["schema"])
            ),
            paths,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the snapshot as a DataFrame."""
        return self.table(name).rows


class SnapshotFolder:
    """A folder of snapshots. ``latest`` is loaded on open and updated whenever this instance publishes."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = Location(spark, folder)
        manifests = [
            name
            for name in (self.folder / "_manifests").names()
            if name.endswith(".json")
        ]
        self.latest = (
            self.at(int(manifests[-1].removesuffix(".json"))) if manifests else None
        )

    def at(self, version: int) -> Snapshot:
        """Load the snapshot with the given version. Versions start at 1."""
        manifest = self._manifest(version)
        if not manifest.exists():
            raise ValueError(f"{self.folder.path} has no version {version}")
        return Snapshot(self.folder, version, **json.loads(manifest.read_text()))

    def find(self, change: str) -> Snapshot | None:
        """Return the snapshot that applied ``change``, or None. Restarted jobs use this to skip completed work."""
        if self.latest is None or change not in self.latest.applied:
            return None
        return self.at(self.latest.applied[change])

    def publish(self, tables: Tables, change: str, remember: bool = True) -> Snapshot:
        """Write ``tables`` and commit them as the next snapshot. Other tables carry over unchanged.

        ``change`` describes the commit. If ``remember`` is true, it is recorded so that ``find`` can look it up.
        """
        base = self.latest or Snapshot(
            self.folder, version=0, change="", applied={}, tables={}
        )
        version = base.version + 1
        unchanged = {
            name: entry for name, entry in base.tables.items() if name not in tables
        }
        manifest_data = {
            "change": change,
            "applied": {**base.applied, change: version} if remember else base.applied,
            "tables": unchanged | self._write_all(tables, version),
        }
        try:
            self._manifest(version).create_text(json.dumps(manifest_data))
        except FileExistsError as error:
            raise ConflictError(
                f"{self.folder.path} changed while '{change}' was being applied"
            ) from error
        log.info(
            "published '%s' as version %d of %s", change, version, self.folder.path
        )
        self.latest = Snapshot(self.folder, version, **manifest_data)
        return self.latest

    def _write_all(self, tables: Tables, version: int) -> dict[str, Mapping]:
        attempt_folder = OwnedFolder(self.folder / "data", f"{version:010}")
        write_tasks = {
            name: partial(self._write, table, f"{attempt_folder.path}/{name}.parquet")
            for name, table in tables.items()
            if table is not None
        }
        try:
            return dict(
                zip(
                    write_tasks,
                    run_concurrently(self.spark, write_tasks.values()),
                    strict=True,
                )
            )
        except Exception:
            attempt_folder.discard()
            raise

    def _write(self, data: Table | DataFrame, destination: str) -> Mapping:
        """Write a table and return its manifest entry. Internal paths are relative so the folder can be moved."""
        table = data if isinstance(data, Table) else Table(data)
        paths = table.write_changes(destination)
        folder_prefix = f"{self.folder.path}/"
        external_paths = [path for path in paths if not path.startswith(folder_prefix)]
        return {
            "schema": table.rows.schema.jsonValue(),
            "own": [
                path.removeprefix(folder_prefix)
                for path in paths
                if path.startswith(folder_prefix)
            ],
            "outside": external_paths,
            "signature": signature(
                Location(self.spark, path) for path in external_paths
            ),
        }

    def _manifest(self, version: int) -> Location:
        return self.folder / f"_manifests/{version:010}.json"
