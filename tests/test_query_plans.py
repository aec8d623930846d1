"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when, xxhash64

from lendlake import Library, analytics, open_library, reports
from lendlake.operators.joins import skew_safe_join
from lendlake.rules.availability import update_copy_availability
from tests.support.spark import physical_plan, settings

# Lower the thresholds so adaptive query execution (AQE) detects skew in only thousands of rows.
LOW_SKEW_THRESHOLD_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def skew_to_hot_key(column):
    return when(col(column) % 3 == 0, 0).otherwise(col(column) % 1000)


@pytest.mark.parametrize("name", reports.__all__)
def test_report_avoids_forced_broadcasts_nested_loop_joins_and_python_udfs(
    cluster, odd, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow",
        physical_plan(getattr(reports, name)(cluster, odd)),
    )


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (
            reports.overdue_loans,
            "IsNull(actualreturndate), LessThan(expectedreturndate,2025-04-15T12:00)",
        ),
        (reports.idle_books, "GreaterThanOrEqual(borrowdate,2024-10-15T12:00)"),
        (
            reports.new_members,
            "GreaterThanOrEqual(dateofregistration,2025-01-01T00:00)",
        ),
        (reports.member_payment_history, "EqualTo(member_id,1030)"),
        (reports.high_fines, "GreaterThan(fineamount,10.00)"),
        (reports.available_copies, "EqualTo(availability,1)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd, report, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in physical_plan(report(spark, odd))


def test_account_summary_pushes_member_filter_down_to_both_loan_scans(spark, odd):
    assert (
        physical_plan(reports.member_account_summary(spark, odd, 1027)).count(
            "EqualTo(member_id,1027)"
        )
        == 2
    )


def test_unused_columns_are_pruned(spark, odd):
    assert "ReadSchema: struct<copy_id:bigint>" in physical_plan(
        reports.most_borrowed_titles(spark, odd)
    )


def test_availability_joins_are_eliminated_when_column_is_not_selected(spark, odd):
    db = open_library(spark, odd)
    copies_df = update_copy_availability(
        update_copy_availability(db, returned=db.borrows), lent=db.borrows
    ).bookcopies
    assert "Join" in physical_plan(copies_df)
    assert "Join" not in physical_plan(
        copies_df.select("id", "book_id", "serialnumber")
    )


def test_top_books_per_category_applies_group_limit_before_shuffle(cluster, odd):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(analytics.top_books_per_category(cluster, odd)),
    )


def test_skew_safe_join_splits_hot_key_when_plain_join_cannot(cluster):
    skewed_df = cluster.range(60_000, numPartitions=8).select(
        skew_to_hot_key("id").alias("key"), xxhash64("id").alias("value")
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        with settings(cluster, LOW_SKEW_THRESHOLD_CONFIG):
            result_df = joined_df.groupBy("key").agg(F.max(col("value") / col("count")))
            result_df.collect()
            return "skew=true" in physical_plan(result_df)

    assert not uses_skew_join(skewed_df.join(key_counts_df, "key"))
    assert uses_skew_join(skew_safe_join(skewed_df, key_counts_df, "key"))


def test_loans_by_librarian_uses_skew_join_on_member_id(cluster, odd):
    source_db = open_library(cluster, odd)

    def generate_table(template_df, num_rows, **columns):
        df = cluster.range(num_rows, numPartitions=8).withColumns(columns)
        return df.unionByName(template_df.limit(0), allowMissingColumns=True)

    db = Library.from_frames(
        cluster,
        borrows=generate_table(
            source_db.borrows,
            60_000,
            member_id=skew_to_hot_key("id"),
            copy_id=col("id"),
            employee_id=lit(2005),
        ),
        bookcopies=generate_table(
            source_db.bookcopies, 60_000, book_id=col("id") % 5000
        ),
        books=generate_table(
            source_db.books, 5000, title=md5(col("id").cast("string"))
        ),
        members=generate_table(source_db.members, 1000),
    )
    with settings(cluster, LOW_SKEW_THRESHOLD_CONFIG):
        loans_df = reports.loans_by_librarian(cluster, db)
        assert len(loans_df.collect()) == 60_000
        assert re.search(r"Join\(skew=true\) \[member_id", physical_plan(loans_df))
