"""Reports on bills, fines and revenue."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from lendlake import defaults, policy
from lendlake.functions.loans import days_late, return_year_month
from lendlake.functions.money import is_paid, is_unpaid, payment_label, total
from lendlake.operators.grouping import group_by_normalized_text
from lendlake.operators.joins import join_parent, with_parent_row
from lendlake.operators.relations import (
    billed_loans,
    aggregate_bills_per_member,
    with_book,
    with_copy,
    with_member,
)
from lendlake.sources.library import Library, Source, open_library

# Maps each revenue metric to the column that is summed over paid bills.
REVENUE_COLUMNS = {
    "borrowing_revenue": "amount",
    "fine_revenue": "fineamount",
    "total_revenue": "totalamount",
}


def members_with_unpaid(spark: SparkSession, source: Source) -> DataFrame:
    """Return members with an outstanding balance and a known address, largest balance first.

    Used to mail reminders. Refunds reduce the balance, and members without a positive balance are excluded.
    """
    db = open_library(spark, source)
    balances = aggregate_bills_per_member(db, is_unpaid()).filter(col("billed") > 0)
    debtors = with_member(db, balances, "fullname", "email", "address_id")
    return (
        join_parent(debtors, "address_id", db.addresses, "street", "city", "postalcode")
        .withColumnsRenamed(
            {"member_id": "id", "bills": "unpaid_count", "billed": "total_unpaid"}
        )
        .select(
            "id",
            "fullname",
            "email",
            "street",
            "city",
            "postalcode",
            "unpaid_count",
            "total_unpaid",
        )
        .orderBy(desc("total_unpaid"), "id")
    )


def top_paying_members(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all members with a paid bill by total amount paid.

    Shows who contributes the most revenue. Members with the same name stay separate, and totals are net of refunds.
    """
    db = open_library(spark, source)
    return (
        with_member(db, aggregate_bills_per_member(db, is_paid()), "fullname", "email")
        .select(
            col("member_id").alias("id"),
            "fullname",
            "email",
            col("billed").alias("total_paid"),
        )
        .orderBy(desc("total_paid"), "id")
    )


def unpaid_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return unpaid bills with member name and book title, largest first.

    Used for debt collection. Includes bills with and without a fine.
    """
    return (
        _join_bill_details(open_library(spark, source), is_unpaid())
        .select(
            "paymentid",
            "member_name",
            "book_title",
            "amount",
            "fineamount",
            "totalamount",
            "note",
        )
        .orderBy(desc("totalamount"), "paymentid")
    )


def high_fines(
    spark: SparkSession, source: Source, threshold: Decimal = policy.HIGH_FINE_THRESHOLD
) -> DataFrame:
    """Return bills of any status with a fine above ``threshold``, highest first.

    Each row includes the due date, the return date and the resulting days late so that the fine can be reviewed.
    """
    return (
        _join_bill_details(
            open_library(spark, source), col("fineamount") > lit(threshold)
        )
        .select(
            "paymentid",
            "member_name",
            "book_title",
            "fineamount",
            "expectedreturndate",
            "actualreturndate",
        )
        .withColumn("days_late", days_late())
        .orderBy(desc("fineamount"), "paymentid")
    )


def payments_by_librarian(
    spark: SparkSession, source: Source, librarian_id: int = defaults.LIBRARIAN_ID
) -> DataFrame:
    """Return the bills processed by a librarian, regardless of who issued the loan, ordered by payment id.

    Used for cash reconciliation. Includes both paid and unpaid bills.
    """
    db = open_library(spark, source)
    bills = _join_bill_details(db, col("employeeid") == librarian_id)
    return (
        with_parent_row(
            bills, db.librarians, librarian_id, col("fullname").alias("processed_by")
        )
        .select(
            "paymentid",
            "member_name",
            "book_title",
            "totalamount",
            "processed_by",
            "note",
        )
        .orderBy("paymentid")
    )


def member_payment_history(
    spark: SparkSession, source: Source, member_id: int = defaults.LARGEST_ACCOUNT_ID
) -> DataFrame:
    """Return a member's bills with loan details, latest loan first.

    Used to resolve billing questions. The rental fee is reported as ``borrowing_fee``.
    """
    db = open_library(spark, source)
    bills = billed_loans(db).filter(col("member_id") == member_id)
    return (
        with_book(db, bills, "title")
        .select(
            "paymentid",
            col("title").alias("book_title"),
            col("amount").alias("borrowing_fee"),
            "fineamount",
            "totalamount",
            "note",
            payment_label().alias("payment_status"),
            "borrowdate",
            "actualreturndate",
        )
        .orderBy(desc("borrowdate"), "paymentid")
    )


def borrowing_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total rental fees collected, excluding fines. The total is null if none were collected."""
    paid_bills = open_library(spark, source).payments.filter(is_paid())
    return paid_bills.agg(total("amount").alias("total_borrowing_revenue"))


def fine_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total fines collected. The total is null if none were collected."""
    paid_bills = open_library(spark, source).payments.filter(is_paid())
    return paid_bills.agg(total("fineamount").alias("total_fine_revenue"))


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum collected fees, fines and totals by return month, latest first. Prepaid open loans have a null month."""
    return (
        billed_loans(open_library(spark, source))
        .filter(is_paid())
        .groupBy(*return_year_month())
        .agg(
            count("*").alias("payment_count"),
            *(
                total(amount_column).alias(metric)
                for metric, amount_column in REVENUE_COLUMNS.items()
            ),
        )
        .orderBy(desc("year"), desc("month"))
    )


def average_fine_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average positive fine per free-text book category, highest first.

    Shows which kinds of book are kept too long. Includes bills of any status.
    """
    db = open_library(spark, source)
    fines_per_copy = (
        billed_loans(db)
        .filter(col("fineamount") > 0)
        .groupBy("copy_id")
        .agg(F.sum("fineamount").alias("fined"), count("*").alias("fines"))
    )
    return group_by_normalized_text(
        with_book(db, fines_per_copy, "category"),
        "category",
        (F.sum("fined").cast("double") / F.sum("fines")).alias("avg_fine_amount"),
        F.sum("fines").alias("payment_count"),
    ).orderBy(desc("avg_fine_amount"), "category")


def payment_status_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bill count and total per stored status. Bills with a null status form a separate 'Unpaid' row."""
    return (
        open_library(spark, source)
        .payments.groupBy("status")
        .agg(
            count("*").alias("payment_count"),
            total("totalamount").alias("total_amount"),
        )
        .select(
            payment_label().alias("payment_status"), "payment_count", "total_amount"
        )
    )


def _join_bill_details(db: Library, condition: Column) -> DataFrame:
    """Add loan dates, member name and title to bills matching ``condition`` whose loan, member, copy and book exist."""
    # Join the string columns last so that they pass through the fewest shuffles.
    bills = with_member(
        db,
        with_copy(db, billed_loans(db).filter(condition)),
        col("fullname").alias("member_name"),
    )
    return join_parent(bills, "book_id", db.books, col("title").alias("book_title"))
