"""Entity resolution to find people with multiple accounts, who can keep borrowing while one account is blocked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, zeroifnull

from lendlake import defaults
from lendlake.functions.clock import TimestampLike
from lendlake.functions.text import normalize_text_or_null
from lendlake.operators.components import connected_components
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.repeats import find_duplicates
from lendlake.rules.screening import count_overdue_loans_by_member
from lendlake.sources.library import Source, open_library
from lendlake.sources.scratch import stage


def linked_member_accounts(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email or a shared name and address.

    Returns one row per member with the group's lowest member id, its size and its total number of overdue loans.
    """
    db = open_library(spark, source)
    components = connected_components(
        _build_shared_contact_edges(db.members)
    ).withColumnRenamed("node", "member_id")
    members = stage(
        db.members.select(col("id").alias("member_id"))
        .join(components, "member_id", "left")
        .join(count_overdue_loans_by_member(db, as_of), "member_id", "left")
        .withColumn("component", coalesce("component", "member_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("member_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum(zeroifnull("overdue_loans")).alias("group_overdue_loans"),
    )
    return skew_safe_join(
        members.select("component", "member_id"), group_stats, "component"
    ).drop("component")


def _build_shared_contact_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each account with a shared match key to the lowest account id with that key."""
    name = normalize_text_or_null("fullname")
    address = col("address_id")
    name_address_key = when(
        name.isNotNull() & address.isNotNull(), struct(name, address)
    )
    match_keys = (normalize_text_or_null("email"), name_address_key)
    return union_by_name(
        find_duplicates(members, "id", key).select("id", "first_id")
        for key in match_keys
    )
