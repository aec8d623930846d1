"""Skew-tolerant many-to-one joins.

None of these joins forces a broadcast. Spark broadcasts a side that it knows is small enough; otherwise it
shuffles, and adaptive query execution (AQE) splits skewed partitions across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64


def join_parent(
    df: DataFrame,
    key: str,
    parent: DataFrame,
    *columns: Column | str,
    how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from the stored table ``parent`` by joining the foreign ``key`` to its ``id``."""
    return df.join(parent.select(col("id").alias(key), *columns), key, how)


def with_parent_row(
    df: DataFrame, parent: DataFrame, row_id: int, *columns: Column | str
) -> DataFrame:
    """Add ``columns`` from one ``parent`` row to every row of ``df``. The result is empty if ``row_id`` is not found.

    Uses a scalar subquery, since a join would shuffle every row to a single key.
    """
    parent_row = parent.filter(col("id") == row_id).select(struct(*columns)).scalar()
    return (
        df.withColumn("_row", parent_row)
        .filter(col("_row").isNotNull())
        .select(*df.columns, "_row.*")
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A plain join does not qualify when it is adjacent to an aggregate or
    another join on the same key, because Spark then shares one shuffle between them. Adding a hash of the
    key to the join condition gives this join its own shuffles, so it can always be split.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` that match ``other`` on ``keys``. Both sides may be skewed."""
    return skew_safe_join(df, other.select(*keys).distinct(), *keys, how="left_semi")


def flag_parent_exists(
    df: DataFrame, key: str, parent: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true where the foreign ``key`` references a row of ``parent``."""
    parent_ids = parent.select(col("id").alias(key), lit(True).alias(flag_col))
    return skew_safe_join(df, parent_ids, key, how="left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_references(batch: DataFrame, **references: tuple[str, DataFrame]) -> DataFrame:
    """Apply ``flag_parent_exists`` for each ``flag=(foreign_key, parent)``. Spark must know the size of ``batch``.

    A left join cannot broadcast the batch, and would shuffle entire parent tables for a handful of rows. Each parent
    is therefore first filtered to the referenced rows with a semi join, which can broadcast a small batch.
    """
    flagged = batch
    for flag_col, (key, parent) in references.items():
        flagged = flag_parent_exists(
            flagged, key, filter_referenced(parent, batch, key), flag_col
        )
    return flagged


def filter_to_batch_range(df: DataFrame, batch: DataFrame, *columns: str) -> DataFrame:
    """Filter ``df`` to the min/max range of ``batch`` in each column, keeping nulls if the batch has any there.

    The bounds are pushed down to Parquet as literals, so file statistics can be used to skip data in a long history.
    """
    bounds = (
        struct(
            F.min(name).cast("string"), F.max(name).cast("string"), F.max(isnull(name))
        )
        for name in columns
    )
    for name, (lower, upper, has_null) in zip(
        columns, batch.agg(*bounds).first(), strict=True
    ):
        in_range = col(name).between(
            *(lit(bound).cast(df.schema[name].dataType) for bound in (lower, upper))
        )
        df = df.filter(in_range | isnull(name) if has_null else in_range)
    return df


def filter_new_rows(batch: DataFrame, history: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``keys`` are not in ``history``, scanning only the batch's key range."""
    existing_keys = semi_join(
        filter_to_batch_range(history.select(*keys), batch, *keys), batch, *keys
    )
    return batch.join(existing_keys, list(keys), "left_anti")


def filter_referenced(parent: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the ``parent`` rows referenced by a child's foreign ``key``. Keys are deduplicated before the shuffle."""
    return parent.join(_get_referenced_ids(children, key), "id", "left_semi")


def filter_unreferenced(parent: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the ``parent`` rows not referenced by any child's foreign ``key``. Null keys are ignored."""
    return parent.join(_get_referenced_ids(children, key), "id", "left_anti")


def _get_referenced_ids(children: DataFrame, key: str) -> DataFrame:
    return children.select(col(key).alias("id")).distinct()
