"""Spark test helpers."""

import inspect
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlake.catalog import JOBS
from lendlake.sources.scratch import get_shared_folder
from tests.support.tables import SCHEMAS, make_rows, to_arrow

# Disable automatic broadcast joins and partition coalescing so test data spans partitions as it would at scale.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_job(
    spark: SparkSession, name: str, source: Path, output_dir: Path
) -> DataFrame:
    """Run a job with default arguments. Jobs that take a ``target`` get their own subdirectory of ``output_dir``."""
    has_target = "target" in inspect.signature(JOBS[name]).parameters
    return (
        JOBS[name](spark, source, target=output_dir / name)
        if has_target
        else JOBS[name](spark, source)
    )


def make_int_df(spark: SparkSession, columns: str, values: list[tuple]) -> DataFrame:
    """Create a DataFrame of bigint columns from space-separated column names and row tuples."""
    schema = pa.schema((name, pa.int64()) for name in columns.split())
    return spark.createDataFrame(
        pa.Table.from_pylist(make_rows(columns, *values), schema)
    )


def make_feed_df(
    spark: SparkSession, name: str, columns: str, *values: tuple
) -> DataFrame:
    """Create a DataFrame with a table or feed's schema from row tuples for a subset of its columns."""
    return spark.createDataFrame(
        to_arrow(name, make_rows(columns, *values)), SCHEMAS[name].ddl
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def list_scratch_entries(spark: SparkSession) -> set[str]:
    """Return the entry names in the session's shared scratch directory."""
    return set(get_shared_folder(spark).names())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()
