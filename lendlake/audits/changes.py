"""Row-level diffs between two versions of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from lendlake.operators.grouping import union_by_name
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import TABLES, Schema
from lendlake.sources.table import Table


def table_changes(
    spark: SparkSession, source: Source, before: Source | None = None
) -> DataFrame:
    """Return the rows 'inserted', 'deleted' or 'updated' since ``before``, listing the changed columns for updates.

    ``before`` is an earlier version of the same tables and defaults to the snapshot preceding ``source``.
    """
    new_db = open_library(spark, source)
    old_db = (
        _open_previous_version(new_db)
        if before is None
        else open_library(spark, before)
    )
    return union_by_name(
        _diff_table(old_db.table(name), new_db.table(name), schema)
        for name, schema in TABLES.items()
    )


def _open_previous_version(db: Library) -> Library:
    if db.version in (None, 1):
        raise ValueError(
            "the source has no earlier snapshot; say what to compare it with"
        )
    return open_library(db.spark, db.folder.path, db.version - 1)


def _diff_table(old_table: Table, new_table: Table, schema: Schema) -> DataFrame:
    key_col, *value_cols = schema.columns
    old_values = col("was")
    new_values = col("now")
    old_rows = old_table.unshared_rows(new_table).select(
        key_col, struct(*value_cols).alias("was")
    )
    new_rows = new_table.unshared_rows(old_table).select(
        key_col, struct(*value_cols).alias("now")
    )
    change_type = (
        when(old_values.isNull(), "inserted")
        .when(new_values.isNull(), "deleted")
        .when(old_values != new_values, "updated")
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~old_values[name].eqNullSafe(new_values[name]), name)
            for name in value_cols
        )
    )
    return (
        old_rows.join(new_rows, key_col, "full")
        .filter(change_type.isNotNull())
        .select(
            lit(schema.name).alias("table_name"),
            col(key_col).alias("row_id"),
            change_type.alias("change"),
            when(change_type == "updated", changed_columns).alias("changed_columns"),
        )
    )
