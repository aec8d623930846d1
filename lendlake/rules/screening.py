"""Eligibility checks that block members with overdue loans from borrowing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendlake import policy
from lendlake.functions.clock import TimestampLike
from lendlake.functions.loans import is_overdue
from lendlake.operators.joins import skew_safe_join
from lendlake.sources.library import Library


class OverdueMemberError(RuntimeError):
    """Raised when an atomic operation would lend to a member with an overdue loan."""

    code = policy.OVERDUE_ERROR_CODE

    def __init__(self, member_id: int):
        super().__init__(
            f"error {self.code}: member {member_id} must return overdue loans before borrowing"
        )
        self.member_id = member_id


def count_overdue_loans_by_member(db: Library, as_of: TimestampLike) -> DataFrame:
    """Count ``overdue_loans`` per ``member_id``, omitting members with none."""
    overdue = db.borrows.filter(is_overdue(as_of))
    return overdue.groupBy("member_id").agg(count("*").alias("overdue_loans"))


def with_overdue_loans(db: Library, df: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Add the ``overdue_loans`` count for each row's member. Rows are evaluated independently."""
    return skew_safe_join(
        df, count_overdue_loans_by_member(db, as_of), "member_id", how="left"
    ).fillna(0, "overdue_loans")


def require_no_overdue_members(df: DataFrame) -> None:
    """Raise ``OverdueMemberError`` if any row has ``overdue_loans > 0``."""
    (overdue_member_id,) = (
        df.filter(col("overdue_loans") > 0).agg(F.min("member_id")).first()
    )
    if overdue_member_id is not None:
        raise OverdueMemberError(overdue_member_id)
