"""The paths between the stored tables: bill to loan, loan to member, loan to copy to book.

Every step is an inner join, so a row whose foreign key is null or unknown drops out.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lendlake.functions.loans import is_open
from lendlake.functions.money import total
from lendlake.operators.joins import (
    join_parent,
    skew_safe_join,
    filter_referenced,
    semi_join,
)
from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.library import Library
from lendlake.sources.schemas import TABLES
from lendlake.sources.scratch import stage

_BILLED_LOAN_COLUMNS = (
    "member_id",
    "copy_id",
    "borrowdate",
    "expectedreturndate",
    "actualreturndate",
)


def prepare_for_reports(db: Library) -> Library:
    """The same tables, with the joins and counts staged that each of several reports would shuffle all loans for."""
    shared = (billed_loans, loans_per_book, loan_counts_per_member)
    staged = run_concurrently(
        db.spark, [partial(stage, relation(db)) for relation in shared]
    )
    return replace(
        db,
        prepared={
            relation.__name__: rows
            for relation, rows in zip(shared, staged, strict=True)
        },
    )


def _unless_prepared(
    relation: Callable[[Library], DataFrame],
) -> Callable[[Library], DataFrame]:
    @wraps(relation)
    def rows(db: Library) -> DataFrame:
        return (
            db.prepared[relation.__name__]
            if relation.__name__ in db.prepared
            else relation(db)
        )

    return rows


def with_loan(db: Library, bills: DataFrame, *columns: Column | str) -> DataFrame:
    """Add columns of the loan that each bill is for."""
    return join_parent(bills, "borrowingid", db.borrows, *columns)


@_unless_prepared
def billed_loans(db: Library) -> DataFrame:
    """Each bill with the member, copy and dates of its loan. Filters and column choices still reach the scans."""
    return with_loan(
        db, db.payments.select(*TABLES["payments"].columns), *_BILLED_LOAN_COLUMNS
    )


def with_member(db: Library, rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Add columns of the member that ``member_id`` names."""
    return join_parent(rows, "member_id", db.members, *columns)


def with_copy(db: Library, rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Add ``book_id`` and other columns of the copy that ``copy_id`` names."""
    return join_parent(rows, "copy_id", db.bookcopies, "book_id", *columns)


def with_book(db: Library, rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Add ``book_id`` and other columns of the book whose copy ``copy_id`` names."""
    return join_parent(with_copy(db, rows), "book_id", db.books, *columns)


def get_copies_with_books(db: Library, *columns: Column | str) -> DataFrame:
    """``copy_id`` and ``book_id`` of every copy of an existing book, with columns of that book.

    Joining most of the loans to this shuffles them once, where ``with_book`` would shuffle them twice.
    """
    return join_parent(
        db.bookcopies.select(col("id").alias("copy_id"), "book_id"),
        "book_id",
        db.books,
        *columns
    )


@_unless_prepared
def loans_per_book(db: Library) -> DataFrame:
    """``loans`` per ``book_id`` that was ever lent. They are counted per copy before anything is joined."""
    per_copy = db.borrows.groupBy("copy_id").agg(count("*").alias("loans"))
    return with_copy(db, per_copy).groupBy("book_id").agg(F.sum("loans").alias("loans"))


@_unless_prepared
def loan_counts_per_member(db: Library) -> DataFrame:
    """``loans`` and ``open_loans`` per ``member_id`` that ever borrowed."""
    return db.borrows.groupBy("member_id").agg(
        count("*").alias("loans"), count_if(is_open()).alias("open_loans")
    )


def aggregate_bills_per_member(db: Library, wanted: Column) -> DataFrame:
    """Per ``member_id``, the number of wanted ``bills`` on the member's loans and the total ``billed``."""
    bills = billed_loans(db).filter(wanted)
    return bills.groupBy("member_id").agg(
        count("*").alias("bills"), total("totalamount").alias("billed")
    )


def filter_existing_members(db: Library, rows: DataFrame) -> DataFrame:
    """The rows whose ``member_id`` names a member. Safe to follow with an aggregate per member."""
    return skew_safe_join(
        rows,
        db.members.select(col("id").alias("member_id")),
        "member_id",
        how="left_semi",
    )


def scope_to_members(db: Library, batch: DataFrame) -> Library:
    """A view for reading, with only the members that a staged ``batch`` names and their loans.

    Spark broadcasts the keys of a small batch, so joins on the view shuffle no more than the batch touches.
    """
    members = filter_referenced(db.members, batch, "member_id")
    loans = semi_join(db.borrows, batch, "member_id")
    return db.overwrite("members", members).overwrite("borrows", loans)


def scope_to_loans(db: Library, loans: DataFrame) -> Library:
    """Such a view with only the copies, books and bills of some staged ``loans``."""
    copies = stage(
        filter_referenced(db.bookcopies.select("id", "book_id"), loans, "copy_id")
    )
    books = filter_referenced(db.books, copies, "book_id")
    bills = semi_join(
        db.payments, loans.select(col("id").alias("borrowingid")), "borrowingid"
    )
    return (
        db.overwrite("bookcopies", copies)
        .overwrite("books", books)
        .overwrite("payments", bills)
    )
