"""Bill each late return once, charging the rental fee plus a daily fine."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendlake import policy
from lendlake.functions.loans import is_returned_late, compute_late_charges
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.relations import with_book
from lendlake.operators.running import with_sequential_ids
from lendlake.sources.library import Library

_LOAN_COLUMNS = (
    "copy_id",
    "employee_id",
    "borrowdate",
    "expectedreturndate",
    "actualreturndate",
)


def compute_unbilled_charges(
    db: Library,
    loans: DataFrame,
    *extra_columns: str,
    fine_per_day: Decimal = policy.FINE_PER_DAY
) -> DataFrame:
    """Compute charges for late returns in ``loans`` that have no payment record, without assigning payment IDs.

    Loans with no matching copy or book cannot be priced and are excluded. ``extra_columns`` are passed through.
    """
    late_loans = loans.filter(is_returned_late()).select(
        col("id").alias("borrowingid"), *extra_columns, *_LOAN_COLUMNS
    )
    unbilled = skew_safe_join(
        late_loans,
        db.payments.select("borrowingid").distinct(),
        "borrowingid",
        how="left_anti",
    )
    return with_book(db, unbilled, "priceperday").select(
        "borrowingid",
        *extra_columns,
        col("employee_id").alias("employeeid"),
        *(
            charge.alias(name)
            for name, charge in compute_late_charges(fine_per_day).items()
        ),
        lit(policy.LATE_RETURN_NOTE).alias("note"),
        lit(policy.UNPAID).alias("status"),
    )


def build_bills(db: Library, charges: DataFrame) -> DataFrame:
    """Build ``payments`` rows from unbilled ``charges``, assigning sequential IDs in loan ID order."""
    return with_sequential_ids(
        charges, ["borrowingid"], "paymentid", db.last_id("payments")
    )
