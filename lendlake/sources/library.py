"""An immutable collection of a lending library's tables."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.conform import SchemaError, conform
from lendlake.sources.location import Location, plain_path, read_with_actual_schema
from lendlake.sources.schemas import ARCHIVES, SIDE_TABLES, TABLES
from lendlake.sources.snapshots import Snapshot, SnapshotFolder
from lendlake.sources.table import Table

_SCHEMAS = TABLES | SIDE_TABLES


def _table_property(name: str) -> property:
    return property(
        lambda library: library.table(name).rows, doc=f"The rows of ``{name}``."
    )


@dataclass(frozen=True, eq=False)
class Library:
    """The stored tables as DataFrames. Tables are loaded lazily, and edits return a new ``Library``.

    ``folder`` is the source location, and ``version`` is the snapshot version (``None`` for an export).
    ``prepared`` caches precomputed joins and counts of these tables. Any edit invalidates it.
    """

    spark: SparkSession
    open_table: Callable[[str], Table | None]
    folder: Location | None = None
    version: int | None = None
    edited: Mapping[str, Table] = field(default_factory=dict)
    prepared: Mapping[str, DataFrame] = field(default_factory=dict)

    categories = _table_property("categories")
    librarians = _table_property("librarians")
    books = _table_property("books")
    bookcopies = _table_property("bookcopies")
    addresses = _table_property("addresses")
    members = _table_property("members")
    borrows = _table_property("borrows")
    reserves = _table_property("reserves")
    payments = _table_property("payments")

    @classmethod
    def from_export(cls, folder: Location) -> "Library":
        """Open an export containing one Parquet file or folder per table, named ``<table>.parquet``."""
        return cls(folder.spark, cache(partial(_read_exported_table, folder)), folder)

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> "Library":
        """Open the tables in a published snapshot."""
        open_table = cache(
            lambda name: snapshot.table(name) if name in snapshot else None
        )
        return cls(snapshot.folder.spark, open_table, snapshot.folder, snapshot.version)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Library":
        """Build a library from DataFrames of any source, such as JDBC or a catalog. Omitted tables are empty."""
        if unknown_names := sorted(frames.keys() - TABLES.keys()):
            raise SchemaError(f"unknown tables: {', '.join(unknown_names)}")
        tables = {name: Table(conform(df, TABLES[name])) for name, df in frames.items()}
        return cls(
            spark,
            cache(
                lambda name: tables.get(name) or Table.empty(spark, _SCHEMAS[name].ddl)
            ),
        )

    def table(self, name: str) -> Table:
        """Return the named table, including its pending edits."""
        if table := self._find(name):
            return table
        if name in SIDE_TABLES:
            return Table.empty(self.spark, SIDE_TABLES[name].ddl)
        raise SchemaError(f"table {name} is missing from {self.folder.path}")

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by name."""
        tables = run_concurrently(
            self.spark, [partial(self._find, name) for name in _SCHEMAS]
        )
        return {
            name: table for name, table in zip(_SCHEMAS, tables, strict=True) if table
        }

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name, table in self.tables().items():
            table.rows.createOrReplaceTempView(name)

    def is_from(self, snapshot: Snapshot) -> bool:
        """Return whether the tables were opened from the given snapshot."""
        return self.version == snapshot.version and self.folder.is_same(snapshot.folder)

    def last_id(self, name: str) -> Column:
        """Return the highest ID assigned in a table, including archived rows, or 0 if there is none."""
        key = TABLES[name].key
        archive = self._find(ARCHIVES[name].name) if name in ARCHIVES else None
        return greatest(
            self.table(name).last_id(key), archive.last_id(key) if archive else lit(0)
        )

    def insert(self, name: str, df: DataFrame) -> "Library":
        """Append ``df`` to a table, selecting only the declared columns."""
        return self.with_table(
            name, self.table(name).insert(df.select(*_SCHEMAS[name].columns))
        )

    def update(self, name: str, df: DataFrame) -> "Library":
        """Upsert ``df`` into a table by primary key, ignoring columns that are not in the table."""
        table = self.table(name)
        extra_columns = set(df.columns) - set(table.stored.columns)
        return self.with_table(
            name, table.upsert(df.drop(*extra_columns), _SCHEMAS[name].key)
        )

    def delete(self, name: str, keys: DataFrame) -> "Library":
        """Delete the table rows that match a row in ``keys``, joining on all columns of ``keys``."""
        return self.with_table(name, self.table(name).delete(keys))

    def overwrite(self, name: str, df: DataFrame) -> "Library":
        """Overwrite an entire table with ``df``."""
        return self.with_table(name, Table(df))

    def with_table(self, name: str, table: Table) -> "Library":
        """Return a new library with the named table replaced by ``table``."""
        return replace(self, edited={**self.edited, name: table}, prepared={})

    def _find(self, name: str) -> Table | None:
        return self.edited.get(name) or self.open_table(name)


Source = Library | str | os.PathLike


def open_library(
    spark: SparkSession, source: Source, version: int | None = None
) -> Library:
    """Open an export folder or a published snapshot, using the latest snapshot unless ``version`` is given.

    If ``source`` is already a ``Library``, it is returned unchanged.
    """
    if isinstance(source, Library):
        return source
    snapshots = SnapshotFolder(spark, source)
    snapshot = snapshots.latest if version is None else snapshots.at(version)
    return (
        Library.from_export(snapshots.folder)
        if snapshot is None
        else Library.from_snapshot(snapshot)
    )


def _read_exported_table(folder: Location, name: str) -> Table | None:
    location = folder / f"{name}.parquet"
    if not location.exists():
        return None
    raw_df = read_with_actual_schema(location, _SCHEMAS[name].ddl)
    conformed_df = conform(raw_df, _SCHEMAS[name])
    # New files cannot be mixed with files that need schema conversion or use Hive-style partition directories.
    is_reusable = conformed_df is raw_df and not (
        location.is_folder() and _has_subfolders(raw_df, location)
    )
    return Table(conformed_df, (location.path,) if is_reusable else None)


def _has_subfolders(df: DataFrame, folder: Location) -> bool:
    return any(
        plain_path(uri).rpartition("/")[0] != folder.path for uri in df.inputFiles()
    )
