"""Daily open and overdue loan balances, and late-return statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    get,
    greatest,
    grouping_id,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, timestamp_lit
from lendlake.functions.loans import is_returned_late, days_late, is_open
from lendlake.functions.text import normalize_text
from lendlake.operators.relations import get_copies_with_books, with_member
from lendlake.sources.library import Source, open_library


def daily_loan_balance(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Count started, returned, open and overdue loans for every day from the first loan to ``as_of``.

    Each loan produces at most three deltas, regardless of its duration. The deltas are pre-aggregated by day,
    so the running-total window processes at most one row per calendar day regardless of loan volume.
    """
    has_valid_dates = is_open() | (col("actualreturndate") >= col("borrowdate"))
    start, due, end = (
        col(name).cast("date")
        for name in ("borrowdate", "expectedreturndate", "actualreturndate")
    )
    overdue_from = when(
        due.isNotNull() & (end.isNull() | (due < end)), greatest(start, due)
    )
    deltas = array(
        _build_delta_struct(start, started=1),
        _build_delta_struct(overdue_from, overdue=1),
        _build_delta_struct(
            end, returned=1, overdue=when(overdue_from.isNotNull(), -1).otherwise(0)
        ),
    )
    day = col("day")
    as_of_date = timestamp_lit(as_of).cast("date")
    daily_deltas = (
        open_library(spark, source)
        .borrows.filter(start.isNotNull() & has_valid_dates)
        .select(inline(deltas))
        .filter(day <= as_of_date)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("started", "returned", "overdue")))
    )
    day_window = Window.orderBy("day")
    balances = daily_deltas.withColumns(
        {
            "open_loans": F.sum(col("started") - col("returned")).over(day_window),
            "overdue_loans": F.sum("overdue").over(day_window),
            "holds_until": coalesce(
                date_sub(lead("day").over(day_window), 1), as_of_date
            ),
        }
    )
    is_delta_day = col("calendar_day") == day
    return balances.withColumn(
        "calendar_day", explode(sequence("day", "holds_until"))
    ).select(
        "calendar_day",
        *(
            when(is_delta_day, col(name)).otherwise(0).alias(name)
            for name in ("started", "returned")
        ),
        "open_loans",
        "overdue_loans",
    )


def late_return_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the late-return rate and average days late by category and membership type, with subtotals.

    The ``grain`` column distinguishes subtotal rows from groups whose category or membership is null.
    """
    db = open_library(spark, source)
    returned_loans = db.borrows.dropna(
        subset=["expectedreturndate", "actualreturndate"]
    ).select(
        "member_id", "copy_id", when(is_returned_late(), days_late()).alias("days_late")
    )
    returned_loans = returned_loans.join(
        get_copies_with_books(db, "category_id"), "copy_id"
    )
    group_stats = (
        with_member(
            db, returned_loans, normalize_text("membershiptype").alias("membership")
        )
        .groupBy("category_id", "membership")
        .agg(
            count("*").alias("loans"),
            count("days_late").alias("late"),
            F.sum("days_late").alias("days"),
        )
    )
    # Cube the pre-aggregated rows to avoid expanding every loan into four grouping sets.
    grain = get(
        lit(["both", "category", "membership", "all"]), grouping_id().cast("int")
    )
    metrics = {
        "returned_loans": F.sum("loans"),
        "late_loans": F.sum("late"),
        "late_share": F.sum("late") / F.sum("loans"),
        "avg_days_late": try_divide(F.sum("days"), F.sum("late")),
    }
    return (
        group_stats.cube("category_id", "membership")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "category_id", "membership", *metrics)
    )


def _build_delta_struct(
    day: Column, started: int = 0, returned: int = 0, overdue: Column | int = 0
) -> Column:
    deltas = {"started": started, "returned": returned, "overdue": overdue}
    return struct(
        day.alias("day"), *(lit(delta).alias(name) for name, delta in deltas.items())
    )
