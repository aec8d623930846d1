"""Process returns: make copies available or lend them to waiting members, and bill late returns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendlake.functions.clock import TimestampLike
from lendlake.functions.loans import is_returned_late, is_open
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.relations import scope_to_loans
from lendlake.rules.availability import update_copy_availability
from lendlake.rules.billing import build_bills, compute_unbilled_charges
from lendlake.rules.queues import (
    build_handover_loans,
    delete_fulfilled_reservations,
    match_reservers,
)
from lendlake.rules.screening import require_no_overdue_members, with_overdue_loans
from lendlake.sources.concurrency import run_concurrently
from lendlake.sources.library import Library
from lendlake.sources.scratch import stage


@dataclass(frozen=True)
class Settlement:
    """Result of processing a batch of returns: the updated tables, new loans and new bills."""

    db: Library
    new_loans: DataFrame
    new_bills: DataFrame


def get_earliest_return_dates(returns: DataFrame) -> DataFrame:
    """The earliest ``actualreturndate`` that a feed of returns gives for each loan ``id`` it names."""
    valid_returns = returns.dropna(subset=["borrow_id", "actualreturndate"])
    return valid_returns.groupBy(col("borrow_id").alias("id")).agg(
        F.min("actualreturndate").alias("actualreturndate")
    )


def close_loans(
    db: Library, return_dates: DataFrame, only_open: bool = False
) -> DataFrame:
    """Apply ``return_dates`` to matching loans and stage the result, keeping the old date as ``previous_return``.

    ``return_dates`` contains ``actualreturndate`` and must be unique on its other columns, which are used as
    join keys. Loans that are already closed also get the new date, unless ``only_open`` is set.
    """
    loans = db.borrows.filter(is_open()) if only_open else db.borrows
    join_keys = [name for name in return_dates.columns if name != "actualreturndate"]
    loans = loans.withColumnRenamed("actualreturndate", "previous_return")
    # Loan IDs are unique, so only joins on other keys, such as copy or member, can be skewed.
    return stage(
        loans.join(return_dates, join_keys)
        if join_keys == ["id"]
        else skew_safe_join(loans, return_dates, *join_keys)
    )


def match_reservers_strict(
    db: Library, closed_loans: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return handovers without skipping members. Raise ``OverdueMemberError`` if a recipient has an overdue loan."""
    handovers = stage(match_reservers(db, closed_loans, skip_overdue_at=None))
    require_no_overdue_members(
        with_overdue_loans(db.update("borrows", closed_loans), handovers, as_of)
    )
    return handovers


def settle_returns(
    db: Library,
    closed_loans: DataFrame,
    as_of: TimestampLike,
    handovers: DataFrame | None = None,
) -> Settlement:
    """Upsert ``closed_loans`` and apply all rules triggered by a return.

    Unless ``handovers`` is given, copies are allocated to waiting members who have no overdue loans after the
    whole batch is applied. The new loans are due in the future, so they trigger no further rules.
    """
    db = db.update("borrows", closed_loans)

    def build_new_loans() -> DataFrame:
        resolved_handovers = (
            match_reservers(db, closed_loans, skip_overdue_at=as_of)
            if handovers is None
            else handovers
        )
        return build_handover_loans(db, resolved_handovers, as_of)

    def build_new_bills() -> DataFrame:
        return build_bills(
            db,
            compute_unbilled_charges(
                scope_to_loans(db, closed_loans.filter(is_returned_late())),
                closed_loans,
            ),
        )

    new_loans, new_bills = run_concurrently(
        db.spark, [build_new_loans, build_new_bills]
    )
    updated_db = (
        delete_fulfilled_reservations(db, new_loans)
        .insert("borrows", new_loans)
        .insert("payments", new_bills)
    )
    return Settlement(
        update_copy_availability(updated_db, returned=closed_loans, lent=new_loans),
        new_loans,
        new_bills,
    )
