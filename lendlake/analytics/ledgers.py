"""Receivables aging per member, and workload and payment totals per librarian."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, calendar_days_between, timestamp_lit
from lendlake.functions.loans import is_returned_late
from lendlake.functions.money import is_paid, is_unpaid, coalesce_amount, total
from lendlake.operators.joins import join_parent
from lendlake.sources.library import Source, open_library


def receivables_aging(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Split each member's unpaid balance into aging buckets by days since the loan was returned.

    Bills with no matching member are grouped under a null ``member_id``, so the report sums to the total unpaid.
    """
    db = open_library(spark, source)
    age = col("age")
    aging_buckets = {
        "days_to_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    unpaid_bills = db.payments.filter(is_unpaid()).select("borrowingid", "totalamount")
    days_since_return = calendar_days_between("actualreturndate", timestamp_lit(as_of))
    return (
        join_parent(
            unpaid_bills,
            "borrowingid",
            db.borrows,
            "member_id",
            days_since_return.alias("age"),
            how="left",
        )
        .groupBy("member_id")
        .agg(
            count("*").alias("payment_count"),
            *(
                coalesce_amount(total(when(in_bucket, col("totalamount")))).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
            coalesce_amount(total("totalamount")).alias("total_unpaid"),
        )
    )


def librarian_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize loans issued, members served, bills handled, and amounts collected and outstanding per librarian.

    Used to plan desk staffing. Librarians with no activity are reported with zeros.
    """
    db = open_library(spark, source)
    loan_stats = db.borrows.groupBy(col("employee_id").alias("librarian_id")).agg(
        count("*").alias("loans_issued"),
        count_distinct("member_id").alias("members_served"),
        count_if(is_returned_late()).alias("late_returns"),
    )
    payment_stats = db.payments.groupBy(col("employeeid").alias("librarian_id")).agg(
        count("*").alias("payments_handled"),
        total(when(is_paid(), col("totalamount"))).alias("collected"),
        total(when(is_unpaid(), col("totalamount"))).alias("outstanding"),
    )
    return (
        db.librarians.select(col("id").alias("librarian_id"), "fullname")
        .join(loan_stats, "librarian_id", "left")
        .join(payment_stats, "librarian_id", "left")
        .fillna(
            0, ["loans_issued", "members_served", "late_returns", "payments_handled"]
        )
        .withColumns(
            {name: coalesce_amount(name) for name in ("collected", "outstanding")}
        )
    )
