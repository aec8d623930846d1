"""Bill late returns from a stream of return scans."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, min_by, struct

from lendlake.functions.loans import is_returned_late
from lendlake.operators.joins import join_parent, semi_join
from lendlake.operators.relations import scope_to_loans
from lendlake.rules.billing import compute_unbilled_charges
from lendlake.sources.feeds import Feed, stream_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import LOAN_RETURNS, MONEY
from lendlake.sources.scratch import stage
from lendlake.sources.snapshots import Snapshot, Tables
from lendlake.sources.table import Table
from lendlake.sources.targets import Target, open_target
from lendlake.streaming.runner import fold_stream

_BILLS_SCHEMA = (
    f"borrowingid bigint, return_id bigint, employeeid bigint, amount {MONEY}, fineamount {MONEY}, "
    f"totalamount {MONEY}, note string, status int"
)


def stream_late_fees(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    returns: Feed = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one bill per loan that is returned late and has no stored payment.

    The overdue scan with the lowest ``return_id`` determines the bill, regardless of arrival order. The stored bills
    are the only state, so redelivered scans are deduplicated after any delay.
    """
    db = open_library(spark, source)
    feed = stream_feed(db, LOAN_RETURNS, returns, files_per_batch)
    scans = feed.select(
        "return_id", col("borrow_id").alias("id"), "actualreturndate"
    ).dropna()
    init_tables = partial(_create_initial_tables, spark)
    add_bills = partial(_add_bills, db)
    return fold_stream(
        scans, open_target(db, target), "bills", init_tables, add_bills, interval
    )


def _create_initial_tables(spark: SparkSession) -> Tables:
    return {"bills": Table.empty(spark, _BILLS_SCHEMA)}


def _add_bills(db: Library, current: Snapshot, scans: DataFrame) -> Tables:
    bills = current.table("bills")
    existing = semi_join(
        bills.rows, scans.select(col("id").alias("borrowingid")), "borrowingid"
    )
    existing = existing.select("borrowingid", col("return_id").alias("billed_from"))
    should_upsert = isnull("billed_from") | (col("return_id") < col("billed_from"))
    updates = (
        _compute_first_bills(db, scans)
        .join(existing, "borrowingid", "left")
        .filter(should_upsert)
        .drop("billed_from")
    )
    return {"bills": bills.upsert(stage(updates), "borrowingid")}


def _compute_first_bills(db: Library, scans: DataFrame) -> DataFrame:
    loans = join_parent(
        scans,
        "id",
        db.borrows,
        "copy_id",
        "employee_id",
        "borrowdate",
        "expectedreturndate",
    )
    late_returns = stage(loans.filter(is_returned_late()))
    charges = compute_unbilled_charges(
        scope_to_loans(db, late_returns), late_returns, "return_id"
    )
    bill = struct(*charges.drop("borrowingid").columns)
    first_bills = charges.groupBy("borrowingid").agg(
        min_by(bill, "return_id").alias("bill")
    )
    return first_bills.select("borrowingid", "bill.*")
