"""Conform DataFrames to a declared schema without data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    timestamp_add,
    unix_micros,
    when,
)

from lendlake.functions.clock import timestamp_lit
from lendlake.sources.schemas import TEXT, TIME, Schema

_TEMPORAL_TYPES = ("date", "timestamp")
_NUMERIC_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "decimal",
)


class SchemaError(ValueError):
    """Raised when a table or declared column is missing, or a column has an incompatible type."""


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Rename, cast and reorder columns to match ``schema``, keeping extra columns unchanged at the end.

    A DataFrame that already conforms is returned as is, which preserves predicate pushdown. An invalid or
    lossy cast fails the job that reads the value, with the table and column in the error message.
    """
    if df.dtypes[: len(schema.columns)] == list(schema.columns.items()):
        return df
    source_columns = {name.lower(): (quoted(name), dtype) for name, dtype in df.dtypes}
    columns = []
    for name, target_type in schema.columns.items():
        if name not in source_columns:
            raise SchemaError(f"column {schema.name}.{name} is missing")
        columns.append(
            _checked_cast(
                *source_columns[name], target_type, f"{schema.name}.{name}"
            ).alias(name)
        )
    return df.select(
        *columns,
        *(quoted(name) for name in df.columns if name.lower() not in schema.columns),
    )


def quoted(name: str) -> Column:
    """Return a quoted column reference, safe for names that contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _checked_cast(
    column: Column, source_type: str, target_type: str, qualified_name: str
) -> Column:
    if source_type in (target_type, "void"):
        return column.cast(target_type)
    if not _is_convertible(source_type, target_type):
        raise SchemaError(
            f"column {qualified_name} is {source_type}, which does not fit {target_type}"
        )
    if source_type == "timestamp":
        # Convert in UTC; a plain cast would use the session time zone.
        return timestamp_add(
            "MICROSECOND", unix_micros(column), timestamp_lit("1970-01-01")
        )
    converted = column.try_cast(target_type)
    if source_type != TEXT:
        is_lossless = converted.try_cast(source_type) == column
    elif target_type.startswith("decimal"):
        is_lossless = converted == column.try_cast("decimal(38,18)")
    else:
        is_lossless = converted.isNotNull()
    error_message = concat(
        lit(f"a value of {qualified_name} does not fit {target_type}: "),
        column.cast(TEXT),
    )
    return when(column.isNull() | is_lossless, converted).otherwise(
        raise_error(error_message)
    )


def _is_convertible(source_type: str, target_type: str) -> bool:
    return source_type == TEXT or source_type.partition("(")[0] in (
        _TEMPORAL_TYPES if target_type == TIME else _NUMERIC_TYPES
    )
