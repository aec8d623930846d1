"""Checks for data entry errors that violate no key constraint but distort reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from lendlake.functions.text import normalize_text_or_null, normalize_text
from lendlake.operators.joins import join_parent
from lendlake.operators.repeats import find_duplicates
from lendlake.sources.library import Source, open_library


def duplicate_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate bills (same loan, fee, fine and total), which cause revenue to be double-counted.

    The bill with the lowest id is treated as the original and excluded from the result.
    """
    bills = open_library(spark, source).payments.dropna(subset="borrowingid")
    duplicates = find_duplicates(
        bills, "paymentid", struct("borrowingid", "amount", "fineamount", "totalamount")
    )
    return duplicates.filter(col("paymentid") > col("first_id")).select(
        "paymentid",
        col("first_id").alias("original_paymentid"),
        "borrowingid",
        "totalamount",
        "status",
    )


def serial_number_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find copies with duplicate serial numbers, which make the serial number recorded on a loan ambiguous."""
    copies = open_library(spark, source).bookcopies
    return find_duplicates(copies, "id", normalize_text_or_null("serialnumber")).select(
        col("id").alias("copy_id"),
        "book_id",
        "serialnumber",
        col("first_id").alias("first_copy_id"),
        col("repeats").alias("copies"),
    )


def category_label_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find books whose free-text label does not match their category name.

    The average fines report groups by label and all other reports by category, so they disagree on these books.
    ``fault`` is 'no_label', 'no_category_name' (the category is null, unknown or unnamed) or 'different'.
    """
    db = open_library(spark, source)
    books = db.books.select(
        col("id").alias("book_id"),
        "title",
        "category_id",
        col("category").alias("label"),
    )
    books_with_category = join_parent(
        books,
        "category_id",
        db.categories,
        col("name").alias("category_name"),
        how="left",
    )
    mismatch_reason = when(isnull("label"), "no_label").when(
        isnull("category_name"), "no_category_name"
    )
    return books_with_category.filter(
        ~normalize_text("label").eqNullSafe(normalize_text("category_name"))
    ).select(
        *books.columns,
        "category_name",
        mismatch_reason.otherwise("different").alias("fault")
    )
