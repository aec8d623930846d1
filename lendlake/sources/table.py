"""A Parquet table with pending inserts and deletes."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from lendlake.operators.joins import filter_to_batch_range
from lendlake.sources.location import plain_path, read_parquet
from lendlake.sources.scratch import stage


@dataclass(frozen=True, eq=False)
class Table:
    """Stored rows, minus those whose key is in ``removed``, plus the ``added`` rows.

    Edits return a new table. They are tracked separately from the stored rows so that incremental writes do not
    rewrite the full history. ``paths`` are the Parquet files or folders that contain exactly ``stored``,
    or None if there are no such files.
    """

    stored: DataFrame
    paths: tuple[str, ...] | None = None
    removed: DataFrame | None = None
    added: DataFrame | None = None
    _stored_maxima: dict[str, int] = field(default_factory=dict)

    @classmethod
    def empty(cls, spark: SparkSession, schema: StructType | str) -> "Table":
        """Create an empty table with the given schema."""
        return cls(read_parquet(spark, (), schema), paths=())

    @cached_property
    def rows(self) -> DataFrame:
        """The table's rows with pending edits applied."""
        return self._edited(self.stored)

    @property
    def is_written(self) -> bool:
        """Whether the table is backed by ``paths`` and has no pending edits."""
        return self.paths is not None and self.removed is None and self.added is None

    def files(self) -> set[str]:
        """Return the paths of the files that contain the stored rows."""
        return {plain_path(uri) for uri in self.stored.inputFiles()}

    def unshared_rows(self, other: "Table") -> DataFrame:
        """Return the rows that may differ from ``other``. Files are immutable, so shared files are skipped."""
        if not (self.is_written and other.is_written):
            return self.rows
        return read_parquet(
            self.stored.sparkSession, self.files() - other.files(), self.stored.schema
        )

    def last_id(self, key: str) -> Column:
        """Return the maximum id, or 0. Including removed rows avoids a join and prevents reuse of their ids."""
        if key not in self._stored_maxima:
            (self._stored_maxima[key],) = self.stored.select(
                greatest(F.max(key), lit(0))
            ).first()
        stored_max = lit(self._stored_maxima[key]).cast("bigint")
        return (
            stored_max
            if self.added is None
            else greatest(stored_max, self.added.select(F.max(key)).scalar())
        )

    def insert(self, rows: DataFrame) -> "Table":
        """Append rows, filling missing columns with null."""
        return replace(self, added=_union(self.added, rows))

    def delete(self, keys: DataFrame) -> "Table":
        """Delete rows that match ``keys`` on all of its columns, using null-safe equality."""
        removed = keys if self.removed is None else self.removed.unionByName(keys)
        added = None if self.added is None else _exclude_keys(self.added, keys)
        return replace(self, removed=removed, added=added)

    def upsert(self, rows: DataFrame, *key_columns: str) -> "Table":
        """Insert ``rows``, replacing any existing rows with the same key."""
        return self.delete(rows.select(*key_columns)).insert(rows)

    def split(
        self, condition: Column, classify: Callable[[DataFrame], DataFrame]
    ) -> tuple["Table", DataFrame]:
        """Remove rows in bulk. Return the remaining table and the removed rows as output by ``classify``.

        ``classify`` receives the rows matching ``condition`` and adds ``_leaves``, true for rows to remove. Its
        result is staged, so its joins run once, whereas those of ``delete`` run on every read or write of the table.
        """
        files = self.files() if self.is_written else set()
        # Hash the file path, which is wider than the row itself. On a collision, both files are rewritten.
        rows = self.rows.withColumn(
            "_file", F.hash("_metadata.file_path") if files else lit(0)
        )
        flagged = stage(classify(rows.filter(condition)))
        retained = flagged.filter("_leaves is not true").drop(
            *set(flagged.columns) - set(rows.columns)
        )
        remaining = rows.filter(~condition.eqNullSafe(True)).unionByName(retained)
        removed = flagged.filter("_leaves")
        if not files:
            return Table(remaining.drop("_file")), removed.drop("_file")
        is_touched = col("_file").isin(
            [file_hash for (file_hash,) in removed.select("_file").distinct().collect()]
        )
        uris = rows.filter(is_touched).select("_metadata.file_path").distinct()
        touched_files = {plain_path(uri) for (uri,) in uris.collect()}
        paths = tuple(sorted(files - touched_files))
        base = Table(
            read_parquet(self.stored.sparkSession, paths, self.stored.schema), paths
        )
        return (
            base.insert(remaining.filter(is_touched).drop("_file"))
            if touched_files
            else self
        ), removed.drop("_file")

    def write_changes(self, destination: str) -> list[str]:
        """Write inserted rows, rewrite the files affected by deletes, and return all of the table's paths."""
        if self.paths is None:
            self.rows.write.parquet(destination)
            return [destination]
        if self.is_written:
            return list(self.paths)
        spark = self.stored.sparkSession
        schema = self.stored.schema
        files = self.files()
        touched_files = self._touched(files)
        self._edited(read_parquet(spark, touched_files, schema)).write.parquet(
            destination
        )
        return [
            *(sorted(files - touched_files) if touched_files else self.paths),
            destination,
        ]

    def _edited(self, stored: DataFrame) -> DataFrame:
        return _union(_exclude_keys(stored, self.removed), self.added)

    def _touched(self, files: set[str]) -> set[str]:
        """Return the files to rewrite for pending deletes. A single file is rewritten without scanning for matches."""
        if self.removed is None:
            return set()
        if len(files) <= 1:
            return files
        keys = self.stored.select(
            *self.removed.columns, col("_metadata.file_path").alias("_file")
        )
        matched = join_on_keys(
            filter_to_batch_range(keys, self.removed, *self.removed.columns),
            self.removed,
            "left_semi",
        )
        # Safe to collect: at most one row per file, and the driver already holds the file list.
        return {
            plain_path(uri) for (uri,) in matched.select("_file").distinct().collect()
        }


def join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` to ``keys`` on all columns of ``keys``, using null-safe equality."""
    join_conditions = [
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), join_conditions, how
    )


def _exclude_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return rows if keys is None else join_on_keys(rows, keys, "left_anti")


def _union(left: DataFrame | None, right: DataFrame | None) -> DataFrame:
    if left is None or right is None:
        return right if left is None else left
    return left.unionByName(right, allowMissingColumns=True)
