"""Survival analysis of the time until overdue loans are returned."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, least, product

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, calendar_days_between, timestamp_lit
from lendlake.functions.loans import is_returned_late, is_open
from lendlake.functions.text import normalize_text
from lendlake.operators.joins import join_parent
from lendlake.sources.library import Source, open_library


def overdue_recovery_curve(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Estimate the share of overdue loans still unreturned, by membership type and days overdue.

    Used to time reminders and write-offs. ``share_out`` is the Kaplan-Meier estimate, with loans not returned by
    ``as_of`` treated as right-censored. Loans are pre-aggregated by member and days overdue before the join, and
    each window partition has one row per ``days_overdue`` value.
    """
    db = open_library(spark, source)
    as_of_ts = timestamp_lit(as_of)
    returned_at = col("actualreturndate")
    member_counts = (
        db.borrows.filter(
            (col("expectedreturndate") < as_of_ts) & (is_open() | is_returned_late())
        )
        .groupBy(
            "member_id",
            calendar_days_between(
                "expectedreturndate", least(returned_at, as_of_ts)
            ).alias("days_overdue"),
        )
        .agg(
            count("*").alias("loans"),
            count_if(returned_at <= as_of_ts).alias("returned"),
        )
    )
    membership_window = Window.partitionBy("membership")
    survival_rate = 1 - col("returned") / col("at_risk")
    return (
        join_parent(
            member_counts,
            "member_id",
            db.members,
            normalize_text("membershiptype").alias("membership"),
            how="left",
        )
        .groupBy("membership", "days_overdue")
        .agg(F.sum("loans").alias("loans"), F.sum("returned").alias("returned"))
        .select(
            "membership",
            "days_overdue",
            F.sum("loans")
            .over(membership_window.orderBy(desc("days_overdue")))
            .alias("at_risk"),
            "returned",
            (col("loans") - col("returned")).alias("still_out"),
        )
        .withColumn(
            "share_out",
            product(survival_rate).over(membership_window.orderBy("days_overdue")),
        )
    )
