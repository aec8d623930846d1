"""Reservation queue positions, expected wait times and shelf pull lists."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit

from lendlake import defaults, policy
from lendlake.functions.clock import (
    MICROSECONDS_PER_DAY,
    TimestampLike,
    add_days,
    calendar_days_between,
    microseconds_between,
    timestamp_lit,
)
from lendlake.functions.loans import is_open
from lendlake.operators.expansion import explode_range
from lendlake.operators.joins import skew_safe_join, filter_unreferenced, semi_join
from lendlake.operators.running import ranked
from lendlake.rules.queues import pair_with_queues, waiting_members, with_queue_position
from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.scratch import stage


def reservation_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each waiting member's queue position and the queue length, for all books.

    Used to notify members of their position, which is determined by their earliest reservation of the book.
    """
    queues = with_queue_position(waiting_members(open_library(spark, source)))
    return skew_safe_join(queues, _get_queue_lengths(queues), "book_id")


def reservation_wait_schedule(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    loan_days: int = policy.LOAN_DAYS,
) -> DataFrame:
    """Estimate when each waiting member will get a copy, assuming on-time returns and allocation in queue order.

    Each copy has an initial availability time and is then available again every ``loan_days``. The n-th member gets
    the book's n-th availability slot, so the schedule is computed with a sort instead of iterating over the queue.
    """
    db = open_library(spark, source)
    queues, copies = run_concurrently(
        spark,
        [
            partial(with_queue_position, waiting_members(db)),
            partial(_get_copy_availability, db, as_of, loan_days),
        ],
    )
    cycle_ranges = skew_safe_join(
        copies, _compute_final_cycles(copies, _get_queue_lengths(queues)), "book_id"
    )
    cycles = explode_range(cycle_ranges, col("first_cycle"), col("last_cycle"), "cycle")
    available_at = add_days(
        col("free_at"), (col("cycle") - col("first_cycle")) * loan_days
    )
    slots = cycles.select("book_id", "id", available_at.alias("expected_at"))
    slots = ranked(slots, ["book_id"], ["expected_at", "id"], "queue_position")
    return queues.join(slots, ["book_id", "queue_position"], "left").select(
        "book_id",
        "member_id",
        "queue_position",
        "expected_at",
        calendar_days_between(timestamp_lit(as_of), "expected_at").alias("wait_days"),
    )


def shelf_pull_list(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Match available copies to waiting members and return the list of copies to pull from the shelf.

    Queues are only processed when a copy is returned, so reservations for in-stock books would otherwise go unfilled.
    A copy is available if it is flagged as on the shelf and has no open loan. Overdue members are skipped.
    """
    db = open_library(spark, source)
    on_shelf_copies = db.bookcopies.filter(col("availability") == policy.ON_SHELF)
    available_copies = filter_unreferenced(
        semi_join(on_shelf_copies, db.reserves, "book_id"),
        db.borrows.filter(is_open()),
        "copy_id",
    )
    copies = stage(
        available_copies.select(col("id").alias("copy_id"), "book_id", "serialnumber")
    )
    assignments = pair_with_queues(db, copies, ["copy_id"], skip_overdue_at=as_of)
    return assignments.select(
        *copies.columns, "member_id", "reserve_id", "reservationdate"
    )


def _get_queue_lengths(queues: DataFrame) -> DataFrame:
    return queues.groupBy("book_id").agg(count("*").alias("queue_length"))


def _get_copy_availability(
    db: Library, as_of: TimestampLike, loan_days: int
) -> DataFrame:
    """Return each copy's first availability time and its cycle (the number of whole loan periods since ``as_of``)."""
    as_of_ts = timestamp_lit(as_of)
    loan_period_micros = lit(loan_days * MICROSECONDS_PER_DAY)
    due_dates = (
        db.borrows.filter(is_open() & (col("expectedreturndate") > as_of_ts))
        .groupBy(col("copy_id").alias("id"))
        .agg(F.max("expectedreturndate").alias("free_at"))
    )
    return stage(
        db.bookcopies.select("id", "book_id")
        .dropna()
        .join(due_dates, "id", "left")
        .withColumn("free_at", coalesce("free_at", as_of_ts))
        .withColumn(
            "first_cycle",
            _int_div(
                microseconds_between(as_of_ts, col("free_at")), loan_period_micros
            ),
        )
    )


def _compute_final_cycles(copies: DataFrame, queue_lengths: DataFrame) -> DataFrame:
    """Compute the earliest cycle in which each book's queue is fully served.

    By the end of cycle t, the k earliest available copies have served k * (t + 1) members, minus the sum of
    their first cycles. Solving for t and minimizing over k gives the result, so at most one unused slot is
    generated per copy. Each window partition holds a book's distinct cycles, so it is bounded by the date range.
    """
    cumulative_window = Window.partitionBy("book_id").orderBy("first_cycle")
    running_totals = (
        copies.groupBy("book_id", "first_cycle")
        .agg(count("*").alias("copies"))
        .select(
            "book_id",
            F.sum("copies").over(cumulative_window).alias("in_use"),
            F.sum(col("copies") * col("first_cycle"))
            .over(cumulative_window)
            .alias("missed_turns"),
        )
    )
    last_cycle = _int_div(col("queue_length") + col("missed_turns") - 1, col("in_use"))
    return (
        running_totals.join(queue_lengths, "book_id")
        .groupBy("book_id")
        .agg(F.min(last_cycle).alias("last_cycle"))
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
