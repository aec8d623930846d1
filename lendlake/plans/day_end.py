"""End-of-day jobs that apply the day's feeds and build the next morning's member notices."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike, to_datetime
from lendlake.functions.loans import days_overdue, is_due_within, is_overdue
from lendlake.functions.money import compute_fine, is_unpaid, coalesce_amount, total
from lendlake.operators.grouping import union_by_name
from lendlake.operators.relations import aggregate_bills_per_member
from lendlake.plans.checkout import apply_requests
from lendlake.plans.publishing import ChangeResult, build_idempotency_key, publish_once
from lendlake.plans.reservations import apply_reservations
from lendlake.plans.returns import apply_returns
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import DESK_EVENTS, LOAN_REQUESTS, LOAN_RETURNS
from lendlake.sources.snapshots import SnapshotFolder
from lendlake.sources.targets import Target, open_target


def daily_close(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    events: Feed = None,
    returns: Feed = None,
    requests: Feed = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Apply the day's reservations, returns and loan requests, and publish a single snapshot.

    Returns the number of ``items`` per ``stage`` and ``outcome``, which is 'applied' or the rejection reason.
    The job is idempotent: a rerun with the same arguments applies nothing twice.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    feeds = [
        read_feed(db, DESK_EVENTS, events),
        read_feed(db, LOAN_RETURNS, returns),
        read_feed(db, LOAN_REQUESTS, requests),
    ]
    idempotency_key = build_idempotency_key("daily close", *feeds, as_of=as_of)
    return publish_once(
        db, target, idempotency_key, partial(apply_day, db, *feeds, as_of)
    ).read("report")


def apply_day(
    db: Library,
    events: DataFrame,
    returns: DataFrame,
    requests: DataFrame,
    as_of: TimestampLike,
) -> ChangeResult:
    """Apply reservations, returns and checkouts in order, each to the tables produced by the previous stage.

    This order lets a same-day return fulfil a new reservation, and lets a member who returned an
    overdue book borrow again immediately.
    """
    reservation_result = apply_reservations(db, events)
    return_result = apply_returns(reservation_result.db, returns, as_of)
    checkout_result = apply_requests(return_result.db, requests, as_of)

    stages = (
        ("reservations", reservation_result, DESK_EVENTS.key),
        ("returns", return_result, LOAN_RETURNS.key),
        ("checkouts", checkout_result, LOAN_REQUESTS.key),
    )
    rejects = union_by_name(
        result.rejects.select(
            lit(name).alias("stage"), col(key).alias("message_id"), "reason"
        )
        for name, result, key in stages
    )
    accepted = {
        "reservations": reservation_result.report,
        "returns": return_result.report,
        "handovers": return_result.report.dropna(subset="next_member_id")
        .select("copy_id")
        .distinct(),
        "late_bills": return_result.report.filter("billed"),
        "checkouts": checkout_result.report.dropna(subset="borrow_id"),
    }
    outcomes = union_by_name(
        df.select(lit(name).alias("stage"), lit("applied").alias("outcome"))
        for name, df in accepted.items()
    ).unionByName(rejects.select("stage", col("reason").alias("outcome")))
    return ChangeResult(
        checkout_result.db,
        outcomes.groupBy("stage", "outcome").agg(count("*").alias("items")),
        rejects,
    )


def member_notices(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: TimestampLike | None = None,
    days: int = policy.REMINDER_DAYS,
    fine_per_day: Decimal = policy.FINE_PER_DAY,
) -> DataFrame:
    """Build one notice per member with a loan due within ``days``, an overdue loan or an unpaid balance.

    The notices are published to ``<target>/<as_of date>``, where a rerun supersedes the previous output.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    due_soon = is_due_within(as_of, days)
    overdue = is_overdue(as_of)
    loan_summary = (
        db.borrows.filter(due_soon | overdue)
        .groupBy("member_id")
        .agg(
            count_if(due_soon).alias("due_soon_loans"),
            F.min(when(due_soon, col("expectedreturndate"))).alias("next_due"),
            count_if(overdue).alias("overdue_loans"),
            total(when(overdue, compute_fine(days_overdue(as_of), fine_per_day))).alias(
                "fine"
            ),
        )
    )
    notices = (
        db.members.select(col("id").alias("member_id"), "fullname", "email")
        .join(loan_summary, "member_id", "left")
        .join(aggregate_bills_per_member(db, is_unpaid()), "member_id", "left")
        .filter(col("due_soon_loans").isNotNull() | (col("billed") > 0))
        .fillna(0, ["due_soon_loans", "overdue_loans"])
        .withColumns(
            {
                "estimated_fine": coalesce_amount("fine"),
                "unpaid_total": coalesce_amount("billed"),
            }
        )
        .drop("fine", "bills", "billed")
    )
    as_of_date = to_datetime(as_of).date()
    folder = SnapshotFolder(
        spark, f"{open_target(db, target).folder.path}/{as_of_date}"
    )
    return folder.publish({"notices": notices}, f"notices for {as_of_date}").read(
        "notices"
    )
