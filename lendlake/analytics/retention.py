"""Cohort retention analysis of borrowers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, make_date, month, year

from lendlake.operators.relations import with_member
from lendlake.sources.library import Source, open_library


def member_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active members and retention per cohort, defined by the month of a member's first loan.

    Loans are first deduplicated by member and month, so every window partition is bounded by the number of months.
    """
    db = open_library(spark, source)
    month_index = year("borrowdate") * 12 + month("borrowdate") - 1
    member_months = with_member(
        db,
        db.borrows.select("member_id", month_index.alias("month")).dropna().distinct(),
    )
    cohort = col("cohort")
    active_members = col("active_members")
    cohort_size = F.max(active_members).over(Window.partitionBy("cohort"))
    return (
        member_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("member_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_members"))
        .select(
            make_date(floor(cohort / 12), cohort % 12 + 1, lit(1)).alias(
                "cohort_month"
            ),
            (col("month") - cohort).alias("months_later"),
            active_members,
            (active_members / cohort_size).alias("retention"),
        )
    )
