"""Post-write validation of key constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lendlake.operators.grouping import union_by_name
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import TABLES, Schema


def integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of every primary key, not-null and foreign key constraint, including checks with none.

    'not_null' counts rows with a null value, 'unique' counts duplicate keys beyond the first occurrence, and
    'reference' counts orphaned rows whose foreign key has no match in the parent table.
    """
    db = open_library(spark, source)
    return union_by_name(_audit_key_integrity(db, schema) for schema in TABLES.values())


def _audit_key_integrity(db: Library, parent: Schema) -> DataFrame:
    """Validate a table's primary key and all foreign keys that reference it.

    A single aggregation counts the occurrences of each id in each of these columns. This avoids a join, and
    map-side partial aggregation combines the rows of hot keys before the shuffle.
    """
    key_columns = [(parent, parent.key)] + [
        (child, name)
        for child in TABLES.values()
        for name, table in child.parents.items()
        if table == parent.name
    ]
    key_values = union_by_name(
        db.table(schema.name).rows.select(
            col(name).alias("id"), lit(index).alias("place")
        )
        for index, (schema, name) in enumerate(key_columns)
    )
    key_counts = key_values.groupBy("id").agg(
        array(
            *(count_if(col("place") == index) for index in range(len(key_columns)))
        ).alias("rows")
    )

    is_null = isnull("id")
    row_counts = col("rows")
    checks = [
        _build_check_result(
            parent,
            parent.key,
            "unique",
            when(~is_null & (row_counts[0] > 1), row_counts[0] - 1),
        )
    ]
    for index, (schema, name) in enumerate(key_columns):
        if name in (schema.key, *schema.required):
            checks.append(
                _build_check_result(
                    schema, name, "not_null", when(is_null, row_counts[index])
                )
            )
        if name in schema.parents:
            checks.append(
                _build_check_result(
                    schema,
                    name,
                    "reference",
                    when(~is_null & (row_counts[0] == 0), row_counts[index]),
                )
            )
    return key_counts.agg(array(*checks).alias("checks")).select(inline("checks"))


def _build_check_result(
    schema: Schema, column_name: str, check_name: str, violation_count: Column
) -> Column:
    return struct(
        lit(schema.name).alias("table_name"),
        lit(column_name).alias("column_name"),
        lit(check_name).alias("check_name"),
        zeroifnull(F.sum(violation_count)).alias("violations"),
    )
