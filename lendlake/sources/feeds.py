"""Batch and streaming readers for feeds of pending changes."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnull,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from lendlake.sources.conform import SchemaError, conform
from lendlake.sources.library import Library
from lendlake.sources.location import Location, escape_glob, read_with_actual_schema
from lendlake.sources.schemas import TEXT, TIME, Schema

Feed = DataFrame | str | os.PathLike | None

# Sentinels, by type, for columns missing from a streamed file. Spark's default of null would look like real data.
_MISSING_COLUMN_SENTINELS = {
    TIME: "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
    TEXT: "'<no such column>'",
}
_MISSING_NUMBER_SENTINEL = "-9999999999999937"


def read_feed(db: Library, schema: Schema, feed: Feed = None) -> DataFrame:
    """Read a feed without deduplicating it.

    ``feed`` is a DataFrame or a Parquet path, and defaults to ``<feed name>.parquet`` in the library's folder.
    """
    df = (
        feed
        if isinstance(feed, DataFrame)
        else read_with_actual_schema(
            _resolve_feed_location(db, schema, feed), schema.ddl
        )
    )
    return conform(df, schema).select(*schema.columns)


def stream_feed(
    db: Library, schema: Schema, feed: Feed = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed from a folder of Parquet files, a single file, or any streaming DataFrame.

    A file missing a declared column fails its micro-batch before anything is published. The error names both
    the file and the column.
    """
    if isinstance(feed, DataFrame):
        return read_feed(db, schema, feed)
    location = _resolve_feed_location(db, schema, feed)
    reader = db.spark.readStream.schema(_schema_with_sentinel_defaults(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.is_folder():
        return _require_declared_columns(
            reader.parquet(escape_glob(location.path)), schema
        )
    # The file stream source requires a folder or a glob, so pass a glob that matches only this file.
    folder, _, filename = escape_glob(location.path).rpartition("/")
    return _require_declared_columns(reader.parquet(f"{folder}/{{{filename}}}"), schema)


def fingerprint(rows: DataFrame) -> str:
    """Compute a content fingerprint from 64-bit row hashes, independent of file names, row order and partitioning."""
    # Spark's hash skips nulls, so their positions are hashed as well.
    row_hash = xxhash64(*rows.columns, *(isnull(name) for name in rows.columns))
    count, checksum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{count} rows ({int(checksum or 0) % 2**64:016x})"


def _missing_sentinel_sql(kind: str) -> str:
    return f"CAST({_MISSING_COLUMN_SENTINELS.get(kind, _MISSING_NUMBER_SENTINEL)} AS {kind})"


def _schema_with_sentinel_defaults(schema: Schema) -> StructType:
    """Build a read schema with sentinel defaults that Spark fills in for columns missing from a file."""
    fields = zip(
        StructType.fromDDL(schema.ddl),
        map(_missing_sentinel_sql, schema.columns.values()),
        strict=True,
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinel})
            for field, sentinel in fields
        ]
    )


def _require_declared_columns(rows: DataFrame, schema: Schema) -> DataFrame:
    missing_column = coalesce(
        *(
            when(col(name) == expr(_missing_sentinel_sql(dtype)), name)
            for name, dtype in schema.columns.items()
        )
    )
    error_message = format_string(
        f"column {schema.name}.%s is missing from %s",
        missing_column,
        "_metadata.file_path",
    )
    return rows.filter(
        when(missing_column.isNull(), True).otherwise(raise_error(error_message))
    ).select(*schema.columns)


def _resolve_feed_location(
    db: Library, schema: Schema, feed: str | os.PathLike | None
) -> Location:
    if feed is None and db.folder is None:
        raise SchemaError(
            f"feed {schema.name} must be given, because the tables come from no folder"
        )
    location = (
        db.folder / f"{schema.name}.parquet"
        if feed is None
        else Location(db.spark, feed)
    )
    if not location.exists():
        raise SchemaError(f"feed {schema.name} is missing at {location.path}")
    return location
