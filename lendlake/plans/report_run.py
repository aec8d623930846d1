"""Run all standard reports against one snapshot and publish them atomically."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lendlake import defaults, reports
from lendlake.functions.clock import TimestampLike, to_datetime
from lendlake.operators.grouping import union_by_name
from lendlake.operators.relations import prepare_for_reports
from lendlake.plans.publishing import origin
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.targets import Target, open_target

# Skip the brief reports, which are only projections of other reports.
STANDARD_REPORTS = {
    name: getattr(reports, name)
    for name in reports.__all__
    if not name.endswith("_brief")
}


def run_all_reports(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Write each standard report to its own folder and return the row and column counts.

    All reports use the same tables and the same ``as_of``, and are published to ``target`` atomically. An interrupted
    run publishes nothing, and a repeated run reuses the existing reports without writing.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    snapshots = open_target(db, target)
    change_key = f"reports on {origin(db)} as of {to_datetime(as_of)}"
    if (snapshot := snapshots.find(change_key)) is None:
        with scratch_scope():
            db = prepare_for_reports(db)
            report_dfs = {
                name: _build_report(report_fn, db, as_of)
                for name, report_fn in STANDARD_REPORTS.items()
            }
            snapshot = snapshots.publish(report_dfs, change_key)
    return union_by_name(
        _summarize_report(name, snapshot.read(name)) for name in STANDARD_REPORTS
    )


def _build_report(
    report_fn: Callable[..., DataFrame], db: Library, as_of: TimestampLike
) -> DataFrame:
    accepts_as_of = "as_of" in inspect.signature(report_fn).parameters
    return (
        report_fn(db.spark, db, as_of=as_of)
        if accepts_as_of
        else report_fn(db.spark, db)
    )


def _summarize_report(name: str, report_df: DataFrame) -> DataFrame:
    return report_df.agg(
        lit(name).alias("report_name"),
        count("*").alias("row_count"),
        lit(len(report_df.columns)).alias("column_count"),
    )
