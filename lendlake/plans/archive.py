"""Archival job that moves old, settled loans out of the live tables used by the daily jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, timestamp_lit, to_datetime
from lendlake.functions.loans import is_returned_late
from lendlake.functions.money import is_paid, coalesce_amount, total
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import skew_safe_join
from lendlake.plans.publishing import ChangeResult, origin, publish_once
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import ARCHIVES
from lendlake.sources.targets import Target


def archive_settled_loans(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: TimestampLike = defaults.ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive the settled loans returned before ``cutoff``, together with their bills.

    A loan is settled if all its bills are paid, or if it has none and was not late. Rows move to
    ``archived_borrows`` and ``archived_payments``, which are published together with the live tables. Returns
    control totals for the written tables, per ``table_name`` and ``store``.
    """
    db = open_library(spark, source)
    idempotency_key = f"archive the loans before {to_datetime(cutoff)} in {origin(db)}"
    return _compute_control_totals(
        Library.from_snapshot(
            publish_once(
                db, target, idempotency_key, partial(_apply_archive, db, cutoff)
            )
        )
    )


def _apply_archive(db: Library, cutoff: TimestampLike) -> ChangeResult:
    is_before_cutoff = col("actualreturndate") < timestamp_lit(cutoff)
    live_loans, archived_loans = db.table("borrows").split(
        is_before_cutoff, partial(_flag_archivable_loans, db.payments)
    )
    live_bills, archived_bills = db.table("payments").split(
        is_paid(), partial(_flag_archivable_bills, archived_loans)
    )

    updated_db = db
    for name, live, archived in (
        ("borrows", live_loans, archived_loans),
        ("payments", live_bills, archived_bills),
    ):
        archive_table = db.table(ARCHIVES[name].name).insert(
            archived.drop("_all_paid", "_leaves")
        )
        updated_db = updated_db.with_table(name, live).with_table(
            ARCHIVES[name].name, archive_table
        )
    if _collect_table_totals(updated_db) != _collect_table_totals(db):
        raise ValueError("the live and archived rows would not add up to those before")
    return ChangeResult(updated_db)


def _flag_archivable_loans(payments: DataFrame, old: DataFrame) -> DataFrame:
    bills = payments.groupBy(col("borrowingid").alias("id"))
    bills = bills.agg((count_if(is_paid()) == count("*")).alias("_all_paid"))
    return old.join(bills, "id", "left").withColumn(
        "_leaves", coalesce("_all_paid", ~is_returned_late(), lit(True))
    )


def _flag_archivable_bills(settled: DataFrame, paid: DataFrame) -> DataFrame:
    paid_loan_ids = (
        settled.filter("_all_paid").select(col("id").alias("borrowingid")).distinct()
    )
    return skew_safe_join(
        paid, paid_loan_ids.withColumn("_leaves", lit(True)), "borrowingid", how="left"
    )


def _collect_table_totals(db: Library) -> list:
    return sorted(_compute_control_totals(db).groupBy("table_name").sum().collect())


def _compute_control_totals(db: Library) -> DataFrame:
    return union_by_name(
        db.table(table).rows.agg(
            lit(name).alias("table_name"),
            lit(store).alias("store"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(col(archive.key).cast("decimal(38,0)"))).alias("id_sum"),
            (
                coalesce_amount(total("totalamount"))
                if name == "payments"
                else lit(None)
            ).alias("total_amount"),
        )
        for name, archive in ARCHIVES.items()
        for store, table in (("live", name), ("archive", archive.name))
    )
