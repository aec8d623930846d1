"""Validate that each desk event has a timestamp and the references required for its kind."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendlake import policy
from lendlake.operators.joins import flag_references
from lendlake.sources.library import Library


def with_validity(db: Library, events: DataFrame) -> DataFrame:
    """Add ``is_valid``, which is true if the event has a timestamp and its required references exist.

    Reservations require a member and a book, returns a copy, and checkouts a member and a copy.
    """
    flagged = flag_references(
        events,
        _member=("member_id", db.members),
        _book=("book_id", db.books),
        _copy=("copy_id", db.bookcopies),
    )
    kind, has_member, has_book, has_copy = map(
        col, ("kind", "_member", "_book", "_copy")
    )
    has_required_refs = (
        when(kind == policy.RESERVE, has_member & has_book)
        .when(kind == policy.RETURN, has_copy)
        .when(kind == policy.CHECKOUT, has_member & has_copy)
        .otherwise(False)
    )
    return flagged.select(
        *events.columns, (col("ts").isNotNull() & has_required_refs).alias("is_valid")
    )
