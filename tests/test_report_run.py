"""Tests that reports run together reuse their large joins and match their standalone results."""

from pyspark.sql.functions import lit, xxhash64

from lendlake import open_library, plans, reports
from lendlake.operators.relations import prepare_for_reports
from tests.support.spark import get_shuffle_write_bytes, collect_dicts
from tests.support.tables import to_multiset


def test_run_all_reports_shuffles_loans_once(cluster, branch, tmp_path):
    db = open_library(cluster, branch)
    history_df = cluster.range(100_000, numPartitions=2).select(
        xxhash64("id").alias("id")
    )
    history_df = history_df.withColumns({"member_id": lit(1), "copy_id": lit(10)})
    db = db.overwrite(
        "borrows", db.borrows.unionByName(history_df, allowMissingColumns=True)
    )
    initial_bytes = get_shuffle_write_bytes(cluster)
    db.borrows.repartition(3).write.format("noop").mode("append").save()
    single_shuffle_bytes = get_shuffle_write_bytes(cluster) - initial_bytes

    plans.run_all_reports(cluster, db, tmp_path)
    assert (
        get_shuffle_write_bytes(cluster) - initial_bytes - single_shuffle_bytes
        < 2 * single_shuffle_bytes
    )


def test_shared_joins_preserve_report_results(spark, odd):
    prepared_db = prepare_for_reports(open_library(spark, odd))
    for report in (
        reports.high_fines,
        reports.member_account_summary,
        reports.popular_categories,
    ):
        standalone_rows = to_multiset(collect_dicts(report(spark, odd)))
        assert (
            standalone_rows
            and to_multiset(collect_dicts(report(spark, prepared_db)))
            == standalone_rows
        )


def test_overwrite_invalidates_shared_joins(spark, branch):
    prepared_db = prepare_for_reports(open_library(spark, branch))
    assert not reports.monthly_revenue(spark, prepared_db).isEmpty()
    assert reports.monthly_revenue(
        spark, prepared_db.overwrite("payments", prepared_db.payments.limit(0))
    ).isEmpty()
