"""Helpers for reading corpus tables and adding operator results to DataFrames with arbitrary extra columns."""

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from lendlake.llm.kernels.texts import iter_text_chunks
from lendlake.operators.running import SortOrder, ranked
from lendlake.sources.conform import quoted
from lendlake.sources.location import read_parquet
from lendlake.sources.scratch import stage

Folder = str | os.PathLike

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder on any file system that Spark supports."""
    return read_parquet(spark, [f"{os.fspath(folder)}/{name}.parquet"])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty()`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even when ids are null or duplicated."""
    # Match the exact type read back from Parquet, so joins on the key need no cast and can reuse its partitioning.
    return struct("doc_id", xxhash64(text_or_empty())).cast(DOCUMENT_KEY_TYPE)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark's hash skips nulls and rejects maps, so add null flags and serialize maps to JSON."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = quoted(name)
        hash_inputs += [
            column.isNull(),
            to_json(column) if "map<" in dtype or "variant" in dtype else column,
        ]
    return xxhash64(*hash_inputs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add its fields as columns, overwriting any with the same name."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def join_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``df`` to a (key, value) lookup table. Return the joined DataFrame and the name of its value column."""
    key_name = unique_column_name(df, "_key")
    value_name = unique_column_name(df, "_value")
    joined_df = df.withColumn(key_name, key).join(
        lookup_df.toDF(key_name, value_name), key_name, how
    )
    return joined_df.drop(key_name), value_name


def with_row_number(df: DataFrame, key: str, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based row number per ``key``, spread across tasks even if all rows tie. Ties are broken arbitrarily."""
    # Staging materializes the generated ids, so a retried task partitions the rows the same way.
    staged_df = stage(df.withColumn("_serial", monotonically_increasing_id()))
    return ranked(staged_df, [key], [*order, "_serial"], name).drop("_serial")


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], result_type: str, chunk_bytes: int = 1 << 18
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts, about ``chunk_bytes`` each to limit memory use."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(valid_utf8_text())
