"""Borrowing demand metrics for deciding which books to buy, shelve together or withdraw."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    trunc,
    try_divide,
    year,
)

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike
from lendlake.functions.loans import is_recent
from lendlake.operators.cooccurrence import find_frequent_pairs
from lendlake.operators.joins import join_parent
from lendlake.operators.relations import (
    get_copies_with_books,
    loans_per_book,
    with_copy,
)
from lendlake.sources.library import Source, open_library

# A sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def acquisition_demand(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    months: int = policy.IDLE_MONTHS,
) -> DataFrame:
    """Count copies, total loans, loans in the last ``months`` and waiting members per book.

    A high ``waiting_per_copy`` suggests buying more copies; a lack of recent loans suggests withdrawing some.
    """
    db = open_library(spark, source)
    copy_stats = db.borrows.groupBy(col("copy_id").alias("id")).agg(
        count("*").alias("loans"),
        count_if(is_recent(as_of, months)).alias("recent"),
        F.max("borrowdate").alias("latest"),
    )
    book_stats = (
        db.bookcopies.select("id", "book_id", "availability")
        .join(copy_stats, "id", "left")
        .groupBy("book_id")
        .agg(
            count("*").alias("copies"),
            count_if(col("availability") == policy.ON_SHELF).alias("available_copies"),
            F.sum("loans").alias("total_loans"),
            F.sum("recent").alias("recent_loans"),
            F.max("latest").alias("last_borrowed"),
        )
    )
    waiting_counts = db.reserves.groupBy("book_id").agg(
        count_distinct("member_id").alias("waiting_members")
    )
    return (
        db.books.select(col("id").alias("book_id"), "title")
        .join(book_stats, "book_id", "left")
        .join(waiting_counts, "book_id", "left")
        .fillna(
            0,
            [
                "copies",
                "available_copies",
                "total_loans",
                "recent_loans",
                "waiting_members",
            ],
        )
        .withColumn("waiting_per_copy", try_divide("waiting_members", "copies"))
    )


def top_books_per_category(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most borrowed books per category and year, breaking ties by lowest book id.

    Used for displays and acquisition planning. Each loan is attributed to the year it started.
    """
    db = open_library(spark, source)
    loans = db.borrows.dropna(subset="borrowdate").select(
        "copy_id", year("borrowdate").cast("bigint").alias("year")
    )
    loan_counts = (
        with_copy(db, loans)
        .groupBy("book_id", "year")
        .agg(count("*").alias("borrow_count"))
    )
    # Spark applies the row_number limit map-side, so a large category is never shuffled in full to a single task.
    rank_window = Window.partitionBy("category_id", "year").orderBy(
        desc("borrow_count"), "book_id"
    )
    top_books = (
        join_parent(loan_counts, "book_id", db.books, "category_id", "title")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    return join_parent(
        top_books, "category_id", db.categories, col("name").alias("category_name")
    ).select(
        "category_id",
        "year",
        "place",
        "category_name",
        "book_id",
        "title",
        "borrow_count",
    )


def approx_popular_books(
    spark: SparkSession, source: Source, share: Decimal = Decimal("0.0002")
) -> DataFrame:
    """Return the books that account for at least ``share`` of all loans.

    Estimates would be acceptable, but the counts are exact: loans must be aggregated per copy anyway to look up
    the book, after which an exact count per book costs no more than a sketch.
    """
    loan_counts = loans_per_book(open_library(spark, source)).filter(
        col("book_id").isNotNull()
    )
    return (
        loan_counts.withColumn(
            "total_loans", loan_counts.select(F.sum("loans")).scalar()
        )
        .filter(col("loans") >= col("total_loans") * lit(share))
        .withColumnRenamed("loans", "estimated_loans")
    )


def approx_distinct_borrowers(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans and estimate distinct borrowers per category, monthly and all-time (null ``month_start``).

    The monthly HyperLogLog sketches are merged for the all-time row, so the loans are scanned only once.
    """
    db = open_library(spark, source)
    loans = db.borrows.select(
        "copy_id", "member_id", trunc("borrowdate", "month").alias("month_start")
    )
    monthly_sketches = (
        loans.dropna()
        .join(get_copies_with_books(db, "category_id").dropna(), "copy_id")
        .groupBy("category_id", "month_start")
        .agg(
            count("*").alias("loans"),
            hll_sketch_agg("member_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    grouping_sets = [["category_id", "month_start"], ["category_id"]]
    return monthly_sketches.groupingSets(
        grouping_sets, "category_id", "month_start"
    ).agg(
        F.sum("loans").alias("loans"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("borrowers"),
    )


def books_borrowed_together(
    spark: SparkSession, source: Source, min_readers: int = 3
) -> DataFrame:
    """Return book pairs with at least ``min_readers`` common readers, and the Jaccard similarity of their reader sets.

    All members are included, even outliers such as an institution that has borrowed half the catalogue.
    """
    db = open_library(spark, source)
    member_books = (
        db.borrows.select("member_id", "copy_id")
        .dropna()
        .join(get_copies_with_books(db), "copy_id")
    )
    pairs = find_frequent_pairs(
        member_books.withColumnsRenamed({"member_id": "basket", "book_id": "item"}),
        min_readers,
    )
    union_size = col("first_baskets") + col("second_baskets") - col("shared")
    return pairs.select(
        col("first").alias("first_book_id"),
        col("second").alias("second_book_id"),
        col("shared").alias("common_readers"),
        (col("shared") / union_size).alias("similarity"),
    )
