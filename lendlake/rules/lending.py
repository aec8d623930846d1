"""Create and store open loans, each with a new ID and its copy's serial number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from lendlake.functions.loans import is_open
from lendlake.operators.joins import join_parent, filter_referenced
from lendlake.operators.running import with_sequential_ids
from lendlake.rules.availability import update_copy_availability
from lendlake.sources.conform import quoted
from lendlake.sources.library import Library
from lendlake.sources.schemas import TEXT, TIME


def build_loans(db: Library, requests: DataFrame, order: str) -> DataFrame:
    """Build ``borrows`` rows from approved, staged requests, assigning IDs sorted by the unique column ``order``.

    Requests provide the member, copy, employee, borrow date and due date. Any serial number or actual return
    date in the input is ignored.
    """
    null_columns = {
        "actualreturndate": lit(None).cast(TIME),
        "serialnumber": lit(None).cast(TEXT),
    }
    loans = with_serial_numbers(
        requests.withColumns(null_columns),
        filter_referenced(db.bookcopies, requests, "copy_id"),
    )
    return with_sequential_ids(loans, [order], "id", db.last_id("borrows"))


def store_loans(db: Library, loans: DataFrame) -> Library:
    """Append new loans and mark their copies as checked out."""
    return update_copy_availability(db.insert("borrows", loans), lent=loans)


def with_serial_numbers(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Set each loan's serial number from its copy, even if null. Loans with no matching copy are unchanged."""
    serial_number = when(isnull("_copy"), col("serialnumber")).otherwise(
        col("_copy.serialnumber")
    )
    joined = join_parent(
        loans, "copy_id", copies, struct("serialnumber").alias("_copy"), how="left"
    )
    return joined.withColumn("serialnumber", serial_number).select(
        *map(quoted, loans.columns)
    )


def partition_by_open_status(loans: DataFrame) -> DataFrame:
    """Partition loans so that the small set of open loans is written to separate files.

    Filters on open loans can then skip closed loans using Parquet statistics, and returns rewrite only those files.
    """
    return loans.filter(~is_open()).unionByName(
        loans.filter(is_open()).hint("rebalance")
    )
