"""Reports on reservation queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake import defaults
from lendlake.functions.text import text_matches
from lendlake.operators.grouping import group_by_normalized_text
from lendlake.operators.joins import join_parent, filter_referenced
from lendlake.operators.relations import with_member
from lendlake.sources.library import Source, open_library

_RESERVATION_COLUMNS = ("id", "book_id", "member_id", "reservationdate")


def reservation_queue(
    spark: SparkSession, source: Source, book_id: int = defaults.BESTSELLER_ID
) -> DataFrame:
    """Return a book's reservation queue, ordered by reservation date ascending with nulls first.

    Shows who is next when a copy is returned. Members with multiple reservations are not deduplicated.
    """
    db = open_library(spark, source)
    queue = with_member(
        db,
        db.reserves.filter(col("book_id") == book_id).select(*_RESERVATION_COLUMNS),
        "fullname",
    )
    return queue.select("fullname", *_RESERVATION_COLUMNS).orderBy(
        "reservationdate", "id"
    )


def reservation_queue_brief(
    spark: SparkSession, source: Source, book_id: int = defaults.BOOK_ID
) -> DataFrame:
    """Return a book's reservation queue with only member names and reservation dates."""
    return reservation_queue(spark, source, book_id).select(
        "fullname", "reservationdate"
    )


def reservations_by_title(
    spark: SparkSession, source: Source, title: str = defaults.RESERVED_TITLE
) -> DataFrame:
    """Return the reservations for all books with the given title.

    Shows demand across editions, each of which has its own queue.
    """
    db = open_library(spark, source)
    editions = db.books.filter(text_matches("title", title))
    reservations = join_parent(
        db.reserves.select(*_RESERVATION_COLUMNS), "book_id", editions, "title"
    )
    return with_member(db, reservations, "fullname").select(
        "title", "fullname", "reservationdate"
    )


def reserved_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct titles with at least one reservation."""
    db = open_library(spark, source)
    return group_by_normalized_text(
        filter_referenced(db.books, db.reserves, "book_id"), "title"
    )
