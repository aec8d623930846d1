"""Maintain the availability flag of copies as they are lent and returned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lendlake import policy
from lendlake.operators.grouping import union_by_name
from lendlake.sources.library import Library


def update_copy_availability(
    db: Library, *, returned: DataFrame | None = None, lent: DataFrame | None = None
) -> Library:
    """Mark ``returned`` copies as available and ``lent`` copies as checked out, matching on ``copy_id``.

    A copy present in both inputs is marked as checked out. Null and unmatched IDs are ignored.
    """
    updates = union_by_name(
        loans.select(col("copy_id").alias("id"), lit(flag).alias("_flag"))
        for loans, flag in ((returned, policy.ON_SHELF), (lent, policy.CHECKED_OUT))
        if loans is not None
    )
    flags = updates.groupBy("id").agg(F.min("_flag").alias("_flag"))
    # Updated copies are spread across all files, so overwrite the table. Downstream steps that do not read the flag
    # skip this join, because Spark eliminates a left join on unique keys when its right-side columns are unused.
    copies = db.bookcopies.join(flags, "id", "left").withColumn(
        "availability", coalesce("_flag", "availability")
    )
    return db.overwrite("bookcopies", copies.drop("_flag"))
