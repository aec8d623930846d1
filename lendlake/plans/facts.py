"""Denormalized loan fact table for dashboards and ad-hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, trunc, when, zeroifnull

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, to_datetime
from lendlake.functions.loans import (
    is_returned_late,
    days_late,
    days_overdue,
    is_open,
    is_overdue,
)
from lendlake.functions.money import is_paid, is_unpaid, coalesce_amount, total
from lendlake.operators.joins import join_parent
from lendlake.plans.publishing import origin
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.location import OwnedFolder, read_parquet
from lendlake.sources.snapshots import SnapshotFolder
from lendlake.sources.table import Table
from lendlake.sources.targets import Target, open_target

FACTS_TABLE = "loan_facts"


def publish_loan_facts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Publish every loan with its book, member, librarian, state and bill totals, partitioned by ``loan_month``.

    Null or unmatched foreign keys yield null dimension columns. Before publishing, the output is read back and
    validated to have exactly one row per loan. A run with different source data or ``as_of`` fully overwrites it.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    snapshots = open_target(db, target)
    facts = _build_loan_facts(db, as_of)
    change_key = f"loan facts of {origin(db)} as of {to_datetime(as_of)}"
    if snapshots.latest is None or snapshots.latest.change != change_key:
        snapshots.publish(
            {FACTS_TABLE: _write_partitioned_by_month(facts, db, snapshots)}, change_key
        )
    return snapshots.latest.read(FACTS_TABLE).select(*facts.columns)


def _build_loan_facts(db: Library, as_of: TimestampLike) -> DataFrame:
    """Build the fact rows, pre-joining the smaller dimension tables so loans are joined only once per key."""
    books = join_parent(
        db.books,
        "category_id",
        db.categories,
        col("name").alias("_category"),
        how="left",
    )
    copies = join_parent(
        db.bookcopies.select("id", "book_id"),
        "book_id",
        books,
        "title",
        "_category",
        how="left",
    )
    members = db.members.select("id", "address_id", "membershiptype")
    members = join_parent(members, "address_id", db.addresses, "city", how="left")
    bill_totals = db.payments.groupBy(col("borrowingid").alias("id")).agg(
        count("*").alias("bills"),
        total(when(is_paid(), col("totalamount"))).alias("paid"),
        total(when(is_unpaid(), col("totalamount"))).alias("unpaid"),
    )
    loan_columns = (
        "member_id",
        "copy_id",
        "employee_id",
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )
    loans = db.borrows.select("id", *loan_columns).join(bill_totals, "id", "left")
    loans = join_parent(
        loans, "member_id", members, "membershiptype", "city", how="left"
    )
    loans = join_parent(
        loans, "copy_id", copies, "book_id", "title", "_category", how="left"
    )
    loans = join_parent(
        loans,
        "employee_id",
        db.librarians,
        col("fullname").alias("librarian_name"),
        how="left",
    )
    loan_state = (
        when(is_overdue(as_of), "overdue")
        .when(is_open(), "open")
        .when(is_returned_late(), "late")
    )
    return loans.select(
        col("id").alias("borrow_id"),
        *loan_columns,
        trunc(col("borrowdate").cast("date"), "month").alias("loan_month"),
        "book_id",
        "title",
        col("_category").alias("category_name"),
        "membershiptype",
        "city",
        "librarian_name",
        loan_state.otherwise("returned").alias("loan_state"),
        when(is_overdue(as_of), days_overdue(as_of))
        .when(is_returned_late(), days_late())
        .alias("days_late"),
        zeroifnull("bills").alias("payment_count"),
        coalesce_amount("paid").alias("paid_total"),
        coalesce_amount("unpaid").alias("unpaid_total"),
    )


def _write_partitioned_by_month(
    facts: DataFrame, db: Library, snapshots: SnapshotFolder
) -> Table:
    output_folder = OwnedFolder(snapshots.folder / "data", FACTS_TABLE)
    path = f"{output_folder.path}/{FACTS_TABLE}.parquet"
    try:
        # Rebalance so small partitions are written as one file and large ones are split across tasks.
        facts.hint("rebalance", "loan_month").write.partitionBy("loan_month").parquet(
            path
        )
        written_df = read_parquet(db.spark, [path], facts.schema)
        row_count, loan_count = written_df.agg(
            count("*"), count_distinct("borrow_id")
        ).first()
        if not row_count == loan_count == db.borrows.count():
            raise ValueError(
                f"the facts would not hold each loan once: {row_count} rows for {loan_count} loan ids"
            )
    except Exception:
        output_folder.discard()
        raise
    return Table(written_df, (path,))
