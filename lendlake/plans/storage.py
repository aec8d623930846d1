"""Jobs that load the stored tables and save a full copy of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)

from lendlake.operators.grouping import union_by_name
from lendlake.plans.publishing import origin
from lendlake.rules.lending import partition_by_open_status
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import TABLES, TEXT, Schema
from lendlake.sources.targets import Target, open_target, require_up_to_date


def load_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Register the stored tables as SQL views, and return row and null counts for each declared column.

    Use it to validate a new export: it scans every value and raises an error naming any missing table, missing column
    or column with a type mismatch. No data is dropped or modified, and extra columns pass through.
    """
    db = open_library(spark, source)
    db.create_views()
    return union_by_name(
        _profile_columns(db.table(name).rows, schema) for name, schema in TABLES.items()
    )


def save_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish a self-contained copy of the stored tables, then read it back and return per-table statistics.

    All nine tables are required. Each is fully rewritten, so the source and its old snapshots can be retired.
    Archives and applied-message logs are included, so batch jobs and the live circulation can resume from the copy.
    If the source has changed, it is saved again as the next version, unless the copy has also been modified.
    """
    db = open_library(spark, source)
    snapshots = open_target(db, target)
    change_key = f"save {origin(db)}"
    snapshot = snapshots.find(change_key)
    if snapshot is None:
        is_unmodified_copy = (
            db.folder
            and snapshots.latest
            and snapshots.latest.change.startswith(f"save {db.folder.path} ")
        )
        if not is_unmodified_copy:
            require_up_to_date(db, snapshots)
        tables = {name: db.table(name).rows for name in TABLES | db.tables()}
        snapshot = snapshots.publish(
            tables | {"borrows": partition_by_open_status(db.borrows)}, change_key
        )
    return union_by_name(_profile_table(snapshot.read(name), name) for name in TABLES)


def _profile_columns(df: DataFrame, schema: Schema) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_number"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for position, name in enumerate(schema.columns, start=1)
    ]
    profile = df.agg(array(*column_stats).alias("columns"))
    return profile.select(lit(schema.name).alias("table_name"), inline("columns"))


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    # Rename columns by position, since extra columns can have arbitrary names.
    renamed_df = df.toDF(*(f"cell_{position}" for position in range(len(df.columns))))
    null_counts = [count_if(isnull(column)) for column in renamed_df.columns]
    text_lengths = [
        zeroifnull(F.sum(length(column)))
        for column, dtype in renamed_df.dtypes
        if dtype == TEXT
    ]
    zero = lit(0).cast("bigint")
    return renamed_df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.min("cell_0").alias("min_id"),
        F.max("cell_0").alias("max_id"),
        sum(null_counts, zero).alias("null_cells"),
        sum(text_lengths, zero).alias("text_length"),
    )
