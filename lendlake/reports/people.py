"""Reports on members and staff. Loans and bills are aggregated by id before names are joined."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike, timestamp_lit, to_datetime
from lendlake.functions.money import is_unpaid
from lendlake.functions.text import text_matches
from lendlake.operators.grouping import rank_by_total_count
from lendlake.operators.joins import join_parent, filter_unreferenced
from lendlake.operators.relations import (
    aggregate_bills_per_member,
    loan_counts_per_member,
    with_member,
)
from lendlake.sources.library import Source, open_library
from lendlake.sources.schemas import TABLES


def loans_per_member(spark: SparkSession, source: Source) -> DataFrame:
    """Rank member names by loan count. Members with the same name are grouped together.

    Shows who uses the library most. A book that is borrowed twice counts twice.
    """
    db = open_library(spark, source)
    counts = loan_counts_per_member(db).withColumnRenamed("loans", "books_borrowed")
    return rank_by_total_count(
        with_member(db, counts, "fullname"), "fullname", "books_borrowed"
    )


def new_members(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Return members who registered in the calendar year of ``as_of``.

    Used to welcome new members. Covers the whole year, including registrations dated after ``as_of``.
    """
    year = to_datetime(as_of).year
    registered_at = col("dateofregistration")
    # A range predicate is pushed down to the Parquet scan; a filter on year(registered_at) would not be.
    in_year = (registered_at >= timestamp_lit(date(year, 1, 1))) & (
        registered_at < timestamp_lit(date(year + 1, 1, 1))
    )
    return (
        open_library(spark, source)
        .members.filter(in_year)
        .select(*TABLES["members"].columns)
    )


def members_without_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Return members who have never borrowed anything, for engagement campaigns."""
    db = open_library(spark, source)
    return filter_unreferenced(
        db.members, loan_counts_per_member(db), "member_id"
    ).select(*TABLES["members"].columns)


def member_by_name(
    spark: SparkSession, source: Source, fullname: str = defaults.MEMBER_NAME
) -> DataFrame:
    """Return contact details for members with the given name and a known address.

    Used to look up an account at the desk. Returns one row per matching member.
    """
    db = open_library(spark, source)
    members = db.members.filter(text_matches("fullname", fullname)).select(
        "id", "fullname", "email", "address_id"
    )
    return join_parent(members, "address_id", db.addresses, "street", "city").drop(
        "address_id"
    )


def member_account_summary(
    spark: SparkSession, source: Source, member_id: int | None = None
) -> DataFrame:
    """Summarize the profile, loans, open loans, unpaid bills and balance of every member, or only of ``member_id``.

    Missing counts default to 0, but the balance is null if there is no unpaid amount.
    """
    db = open_library(spark, source)
    member_filter = lit(True) if member_id is None else col("member_id") == member_id
    profiles = db.members.select(
        col("id").alias("member_id"),
        "fullname",
        "email",
        "membershiptype",
        "dateofregistration",
        when(col("status") == policy.ACTIVE, "Active")
        .otherwise("Inactive")
        .alias("member_status"),
    )
    loan_counts = loan_counts_per_member(db).withColumnsRenamed(
        {"loans": "total_borrows", "open_loans": "current_borrows"}
    )
    balances = aggregate_bills_per_member(db, is_unpaid()).withColumnsRenamed(
        {"bills": "unpaid_payments", "billed": "outstanding_balance"}
    )
    return (
        profiles.filter(member_filter)
        .join(loan_counts.filter(member_filter), "member_id", "left")
        .join(balances.filter(member_filter), "member_id", "left")
        .fillna(0, ["total_borrows", "current_borrows", "unpaid_payments"])
    )


def librarian_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Rank librarian names by number of loans issued. Librarians with the same name are grouped together.

    Shows how the desk workload is distributed. For one row per person, see ``librarian_activity``.
    """
    db = open_library(spark, source)
    counts = db.borrows.groupBy("employee_id").agg(
        count("*").alias("borrowings_handled")
    )
    counts_with_names = join_parent(counts, "employee_id", db.librarians, "fullname")
    return rank_by_total_count(counts_with_names, "fullname", "borrowings_handled")


def librarians_by_role(
    spark: SparkSession, source: Source, role: str = defaults.LIBRARIAN_ROLE
) -> DataFrame:
    """Return staff with the given role, including contact details and schedules."""
    staff = open_library(spark, source).librarians.filter(text_matches("role", role))
    return staff.select("id", "fullname", "email", "phonenumber", "workschedule")
