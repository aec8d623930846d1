"""Recommend unread books, scored by the probability that the member borrows them next.

This is a mixture model in which every member has a latent favourite category. With probability *loyalty* they choose
from that category, and otherwise from the whole catalogue, in both cases in proportion to book popularity (distinct
readers). Loyalty and popularity are estimated from all loans, and Bayes' rule infers the favourite from the member's
own history. A book's score is its share of all (member, book) pairs times the member's *lift* for its category.

A member's best books are therefore near the top of the overall popularity ranking or that of a category they have
read. Limiting candidates to those gives the exact top-k without cross joining members to the catalogue or each other.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log1p,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, timestamp_lit
from lendlake.operators.expansion import explode_range
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.relations import get_copies_with_books, filter_existing_members
from lendlake.operators.running import ranked
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.scratch import stage

# Popularity rankings (the ``chart`` column) are keyed by category id, except for these two sentinel values.
_OVERALL = "overall"
_NO_CATEGORY = "none"

# A loyalty of 1 would give every possible favourite zero likelihood for a member who has read from two categories.
_MAX_LOYALTY = 0.9


def book_recommendations(
    spark: SparkSession,
    source: Source,
    history_end: TimestampLike = defaults.HISTORY_END,
    places: int = 10,
) -> DataFrame:
    """Recommend unread books to every member who borrowed before ``history_end``, for engagement campaigns.

    Only loans before ``history_end`` are used. ``score`` is the modelled probability of borrowing that book next.
    """
    history = stage(_get_borrow_history(open_library(spark, source), history_end))
    entries = history.withColumn("chart", explode(array("category", lit(_OVERALL))))
    rankings = _rank_by_popularity(entries, history.count())
    read_counts = stage(
        entries.groupBy("member_id", "chart").agg(count("*").alias("books_read"))
    )
    weights = stage(
        rankings.groupBy("chart").agg(
            F.sum("share").alias("weight"), F.max("share").alias("top_share")
        )
    )

    candidate_rankings = _select_candidate_rankings(
        read_counts,
        rankings,
        weights,
        _estimate_category_loyalty(read_counts, weights),
        places,
    )
    candidates = (
        explode_range(candidate_rankings, lit(1), col("depth"), "chart_place")
        .join(rankings, ["chart", "chart_place"])
        .withColumn("score", col("share") * col("lift"))
        .filter(col("score") >= col("score_to_beat"))
        .groupBy("member_id", "book_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["member_id", "book_id"], "left_anti")
    )
    # Spark applies the row_number limit map-side, so a high-volume member (e.g. an institution) cannot skew one task.
    rank = row_number().over(
        Window.partitionBy("member_id").orderBy(desc("score"), "book_id")
    )
    return candidates.select(
        "member_id", rank.alias("place"), "book_id", "score"
    ).filter(col("place") <= places)


def _get_borrow_history(db: Library, history_end: TimestampLike) -> DataFrame:
    """Return the distinct books each existing member borrowed before ``history_end``, with their ``category``."""
    category = coalesce(col("category_id").cast("string"), lit(_NO_CATEGORY)).alias(
        "category"
    )
    loans = db.borrows.filter(col("borrowdate") < timestamp_lit(history_end)).select(
        "member_id", "copy_id"
    )
    member_books = (
        loans.join(get_copies_with_books(db, "category_id"), "copy_id")
        .drop("copy_id")
        .distinct()
    )
    return filter_existing_members(db, member_books).select(
        "member_id", "book_id", category
    )


def _rank_by_popularity(entries: DataFrame, total_reads: int) -> DataFrame:
    """Rank books within each ``chart`` by their ``share`` of all reads, stored as a decimal for deterministic sums."""
    share = (count("*") / total_reads).cast("decimal(18,17)")
    shares = entries.groupBy("chart", "book_id").agg(share.alias("share"))
    return ranked(shares, ["chart"], [desc("share"), "book_id"], "chart_place")


def _estimate_category_loyalty(read_counts: DataFrame, weights: DataFrame) -> float:
    """Solve for loyalty, given that two of a member's books share a category if both were loyal choices or by chance."""
    is_category = col("chart") != _OVERALL
    books_read = col("books_read").cast("double")
    same_category_rate = try_divide(
        F.sum(books_read * (books_read - 1)),
        F.sum(books_read) * (F.sum(books_read) - 1),
    )
    chance_rate = weights.filter(is_category).select(F.sum(col("weight") ** 2)).scalar()
    member_rates = (
        read_counts.filter(is_category)
        .groupBy("member_id")
        .agg(same_category_rate.alias("alike"))
    )
    observed, expected = member_rates.agg(avg("alike")).select("*", chance_rate).first()
    if observed is None or observed <= expected:
        return 0.0
    return min(
        round(math.sqrt((observed - expected) / (1 - expected)), 2), _MAX_LOYALTY
    )


def _select_candidate_rankings(
    read_counts: DataFrame,
    rankings: DataFrame,
    weights: DataFrame,
    loyalty: float,
    places: int,
) -> DataFrame:
    """Return the rankings that may contain a member's top books, with the ``lift`` and the ``depth`` to search.

    The first ``books_read + places`` entries of a ranking include at least ``places`` unread books, so the score at
    that depth is a lower bound for the member's top books. Window partitions hold at most one row per category.
    """
    read_counts = read_counts.withColumn("depth", col("books_read") + places)
    depth_shares = rankings.select(
        "chart", col("chart_place").alias("depth"), col("share").alias("share_at_depth")
    )
    joined_df = skew_safe_join(
        skew_safe_join(read_counts, weights, "chart"),
        depth_shares,
        "chart",
        "depth",
        how="left",
    )

    ordered_window = Window.partitionBy("member_id").orderBy("chart")
    member_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each book read in a category multiplies the odds that it is the favourite. The overall ranking represents the
    # unread categories, whose odds are unchanged. Odds are divided by their maximum to avoid overflow.
    log_odds_per_book = log1p(loyalty / ((1 - loyalty) * col("weight")))
    log_odds = when(
        col("chart") != _OVERALL, col("books_read") * log_odds_per_book
    ).otherwise(0.0)
    odds = exp(log_odds - col("strongest"))
    unread_odds = exp(-col("strongest"))
    mean_odds = unread_odds + F.sum(col("weight") * (odds - unread_odds)).over(
        member_window
    )
    return (
        joined_df.withColumn("strongest", F.max(log_odds).over(member_window))
        .withColumn("lift", 1 - loyalty + loyalty * odds / mean_odds)
        .withColumn(
            "score_to_beat",
            F.max(zeroifnull(col("share_at_depth") * col("lift"))).over(member_window),
        )
        .filter(col("top_share") * col("lift") >= col("score_to_beat"))
        .select("member_id", "chart", "depth", "lift", "score_to_beat")
    )
