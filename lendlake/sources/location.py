"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Location:
    """A file or folder accessed using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._files.isDirectory(self._path)

    def is_same(self, other: "Location") -> bool:
        """Return whether both locations resolve to the same path, following local symlinks."""
        return _resolve_path(self.path) == _resolve_path(other.path)

    def is_within(self, folder: "Location") -> bool:
        """Return whether this path is ``folder`` or one of its descendants, following local symlinks."""
        return f"{_resolve_path(self.path)}/".startswith(
            f"{_resolve_path(folder.path)}/"
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def file_states(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each data file's path, size and modification time, or nothing if this path is missing."""
        if not self.exists():
            return
        files = self._files.listFiles(self._path, True) if self.is_folder() else None
        statuses = (
            [self._files.getFileStatus(self._path)]
            if files is None
            else _iterate_listing(files)
        )
        for status in statuses:
            path = status.getPath().toString()
            if not re.search("/[._]", path.removeprefix(self.path)):
                yield path, status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file by writing a hidden temp file and renaming it, so readers never see a partial write."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)


class OwnedFolder(Location):
    """A uniquely named folder created by the current run. Only folders of this type are ever deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)

    def discard(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def discard_at_exit(self) -> None:
        """Delete the folder on application exit if it still exists."""
        self._files.deleteOnExit(self._path)


def signature(locations: Iterable[Location]) -> str:
    """Return a digest that changes when a file at or under any of ``locations`` is added, removed or replaced."""
    states = sorted(state for location in locations for state in location.file_states())
    return sha256(repr(states).encode()).hexdigest()[:16]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def plain_path(uri: str) -> str:
    """Decode and normalize a URI. Spark reports input files as encoded URIs in varying forms but reads plain paths."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet files or folders without glob expansion. Given a schema and no paths, return an empty DataFrame."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    escaped_paths = [escape_glob(path) for path in paths]
    # limit(0) lets the optimizer prune joins and unions that involve the empty table.
    return (
        reader.parquet(*escaped_paths) if escaped_paths else reader.parquet().limit(0)
    )


def read_with_actual_schema(location: Location, expected_ddl: str) -> DataFrame:
    """Read a Parquet file or folder with its actual schema so that it can be validated.

    Schema inference triggers a Spark job, so it is skipped for a local file whose footer matches ``expected_ddl``.
    """
    if location.path.startswith("file:") and not location.is_folder():
        df = read_parquet(location.spark, [location.path], expected_ddl)
        if parquet.read_schema(_resolve_path(location.path)).equals(
            to_arrow_schema(df.schema)
        ):
            return df
    return read_parquet(location.spark, [location.path])


def _iterate_listing(listing) -> Iterator:
    while listing.hasNext():
        yield listing.next()


def _resolve_path(path: str) -> str:
    return (
        os.path.realpath(path.removeprefix("file:"))
        if path.startswith("file:")
        else path
    )
