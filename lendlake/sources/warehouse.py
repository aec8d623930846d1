"""Save the stored tables as bucketed tables in the Spark catalog for frequent querying.

Many reports join bills to loans, the two largest tables. Bucketing both by loan id avoids a shuffle in that
join. Every other table is bucketed by its primary key, so joins on that key do not shuffle it either.
"""

from functools import partial

from pyspark.sql import SparkSession

from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.library import Library
from lendlake.sources.schemas import TABLES

# Primary keys distribute evenly. Bucketing by member or book would cause skew: one can have a third of the rows.
BUCKET_COLUMNS = {name: schema.key for name, schema in TABLES.items()} | {
    "payments": "borrowingid"
}


def save_bucketed(db: Library, database: str, buckets: int) -> None:
    """Create ``database`` and save the nine tables to it. Fail without modifying it if it already exists."""
    db.spark.sql("CREATE DATABASE IDENTIFIER(:database)", args={"database": database})
    run_concurrently(
        db.spark, [partial(_save_table, db, database, name, buckets) for name in TABLES]
    )


def open_database(spark: SparkSession, database: str) -> Library:
    """Open the nine tables of a database in the Spark catalog, regardless of storage format."""
    return Library.from_frames(
        spark, **{name: spark.table(f"{database}.{name}") for name in TABLES}
    )


def _save_table(db: Library, database: str, name: str, buckets: int) -> None:
    bucket_key = BUCKET_COLUMNS[name]
    # Repartition by the bucket key to write one file per bucket instead of one per bucket per task.
    rows = db.table(name).rows.repartition(buckets, bucket_key)
    rows.write.format("parquet").bucketBy(buckets, bucket_key).sortBy(
        bucket_key
    ).saveAsTable(f"{database}.{name}")
