"""Inventory metrics: utilisation per copy and stockouts per book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, lit

from lendlake import defaults, policy
from lendlake.functions.clock import (
    MICROSECONDS_PER_DAY,
    TimestampLike,
    add_months,
    microseconds_between,
    timestamp_lit,
)
from lendlake.functions.loans import is_open
from lendlake.operators.intervals import compute_occupancy
from lendlake.operators.joins import join_parent
from lendlake.operators.relations import with_copy
from lendlake.sources.library import Library, Source, open_library


def copy_utilisation(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    months: int = policy.IDLE_MONTHS,
) -> DataFrame:
    """Compute the days each copy was on loan in the last ``months``, to identify surplus copies.

    Time covered by overlapping loans of the same copy is counted once.
    """
    db = open_library(spark, source)
    copies = db.bookcopies.select(
        col("id").alias("copy_id"), "book_id", lit(1).alias("capacity")
    )
    occupancy = compute_occupancy(
        copies, _get_recent_loan_intervals(db, as_of, months), "copy_id"
    )
    return occupancy.select(
        "copy_id",
        "book_id",
        (col("time_full") / MICROSECONDS_PER_DAY).alias("days_on_loan"),
    )


def book_stockouts(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    months: int = policy.IDLE_MONTHS,
) -> DataFrame:
    """Compute peak concurrent loans and days out of stock in the last ``months`` for each book that has copies.

    Loan counts understate demand for books that are always out of stock; this shows where more copies are needed.
    """
    db = open_library(spark, source)
    inventory = join_parent(
        db.bookcopies.groupBy("book_id").agg(count("*").alias("capacity")),
        "book_id",
        db.books,
    )
    return compute_occupancy(
        inventory,
        with_copy(db, _get_recent_loan_intervals(db, as_of, months)),
        "book_id",
    ).select(
        "book_id",
        col("capacity").alias("copies"),
        col("peak").alias("peak_loans"),
        (col("time_full") / MICROSECONDS_PER_DAY).alias("days_out_of_stock"),
    )


def _get_recent_loan_intervals(
    db: Library, as_of: TimestampLike, months: int
) -> DataFrame:
    """Return loan intervals clipped to the last ``months``, as microsecond offsets from the start of that period."""
    period_end = timestamp_lit(as_of)
    period_start = add_months(period_end, -months)
    overlaps_period = (col("borrowdate") < period_end) & (
        is_open() | (col("actualreturndate") > period_start)
    )
    return db.borrows.filter(overlaps_period).select(
        "copy_id",
        microseconds_between(period_start, greatest("borrowdate", period_start)).alias(
            "start"
        ),
        microseconds_between(period_start, least("actualreturndate", period_end)).alias(
            "end"
        ),
    )
