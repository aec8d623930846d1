"""Catalogue reports: copy availability, demand per title, and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, zeroifnull

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike
from lendlake.functions.loans import is_recent
from lendlake.functions.text import normalize_text, text_matches
from lendlake.operators.grouping import rank_by_total_count
from lendlake.operators.joins import join_parent, filter_referenced, filter_unreferenced
from lendlake.operators.relations import loans_per_book
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import TABLES


def copy_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return every copy in stock with its title and availability flag.

    Used for stocktaking. Copies with no matching book are excluded.
    """
    db = open_library(spark, source)
    return _get_book_copies(db, db.books).drop("id")


def title_availability(
    spark: SparkSession, source: Source, title: str = defaults.STOCKED_TITLE
) -> DataFrame:
    """Return every copy of a title with its availability flag."""
    db = open_library(spark, source)
    return _get_book_copies(db, db.books.filter(text_matches("title", title))).drop(
        "id"
    )


def available_copies(
    spark: SparkSession, source: Source, title: str = defaults.STOCKED_TITLE
) -> DataFrame:
    """Return the available copies of a title, each with its book ID.

    Shows whether the title can be borrowed now. Includes all editions and relies on the stored availability flag.
    """
    db = open_library(spark, source)
    copies = _get_book_copies(db, db.books.filter(text_matches("title", title)))
    return copies.filter(col("availability") == policy.ON_SHELF)


def idle_books(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    months: int = policy.IDLE_MONTHS,
) -> DataFrame:
    """Return books with no loans in the last ``months`` months, as candidates for removal from stock."""
    db = open_library(spark, source)
    lent_copies = filter_referenced(
        db.bookcopies, db.borrows.filter(is_recent(as_of, months)), "copy_id"
    )
    return filter_unreferenced(db.books, lent_copies, "book_id").select(
        *TABLES["books"].columns
    )


def most_borrowed_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all borrowed titles by loan count, aggregating editions that share a title.

    Used for acquisition planning. Returns the full ranking; apply ``limit`` to get the top N.
    """
    db = open_library(spark, source)
    books = join_parent(loans_per_book(db), "book_id", db.books, "title")
    return rank_by_total_count(
        books.withColumnRenamed("loans", "borrow_count"), "title", "borrow_count"
    )


def category_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of categories."""
    return open_library(spark, source).categories.agg(
        count("*").alias("total_categories")
    )


def empty_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the categories with no books.

    These are candidates for new stock or removal. Categories with the same name are distinguished by ID.
    """
    db = open_library(spark, source)
    return filter_unreferenced(db.categories, db.books, "category_id").select(
        "id", "name"
    )


def books_in_category(
    spark: SparkSession, source: Source, name: str = defaults.CATEGORY_NAME
) -> DataFrame:
    """Return the books in all categories with the given name, sorted by title for browsing."""
    db = open_library(spark, source)
    categories = db.categories.filter(text_matches("name", name))
    books = join_parent(
        db.books.select("id", "category_id", "title"), "category_id", categories, "name"
    )
    return books.orderBy(normalize_text("title"), "id").select(
        col("name").alias("category_name"), "title"
    )


def available_copies_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count available copies per category name, in descending order.

    A category with no available copies shows 0 if it has no books or has a book without copies. It is
    excluded if all of its books have copies but none of those copies is available.
    """
    db = open_library(spark, source)
    book_counts = db.bookcopies.groupBy(col("book_id").alias("id")).agg(
        count_if(col("availability") == policy.ON_SHELF).alias("on_shelf")
    )
    category_counts = (
        db.books.select("id", "category_id")
        .join(book_counts, "id", "left")
        .groupBy("category_id")
        .agg(
            F.sum("on_shelf").alias("available_copies"),
            every(col("on_shelf").eqNullSafe(0)).alias("is_all_out"),
        )
    )
    included_categories = (
        _get_category_names(db)
        .join(category_counts, "category_id", "left")
        .fillna({"available_copies": 0, "is_all_out": False})
        .filter(~col("is_all_out"))
    )
    return rank_by_total_count(included_categories, "category_name", "available_copies")


def popular_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Rank category names by loan count, to help allocate the acquisition budget.

    Categories whose copies were never borrowed show 0. Categories without copies are excluded.
    """
    db = open_library(spark, source)
    book_counts = (
        db.bookcopies.select("book_id")
        .distinct()
        .join(loans_per_book(db), "book_id", "left")
    )
    category_counts = (
        join_parent(book_counts, "book_id", db.books, "category_id")
        .groupBy("category_id")
        .agg(F.sum(zeroifnull("loans")).alias("borrow_count"))
    )
    return rank_by_total_count(
        _get_category_names(db).join(category_counts, "category_id"),
        "category_name",
        "borrow_count",
    )


def _get_book_copies(db: Library, books: DataFrame) -> DataFrame:
    copies = join_parent(
        db.bookcopies.select("book_id", "serialnumber", "availability"),
        "book_id",
        books,
        "title",
    )
    return copies.select(
        col("book_id").alias("id"), "title", "serialnumber", "availability"
    )


def _get_category_names(db: Library) -> DataFrame:
    return db.categories.select(
        col("id").alias("category_id"), col("name").alias("category_name")
    )
