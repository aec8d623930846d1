"""Jobs that validate and store a batch of loan requests."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from lendlake import defaults, policy
from lendlake.functions.clock import TimestampLike
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import flag_parent_exists, flag_references, skew_safe_join
from lendlake.operators.relations import scope_to_members
from lendlake.plans.publishing import (
    ChangeResult,
    build_idempotency_key,
    publish_once,
    finalize_batch,
)
from lendlake.rules.deliveries import filter_unapplied_messages
from lendlake.rules.lending import build_loans, store_loans
from lendlake.rules.screening import require_no_overdue_members, with_overdue_loans
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import LOAN_REQUESTS
from lendlake.sources.scratch import stage
from lendlake.sources.targets import Target

_LOAN_COLUMNS = (
    "member_id",
    "copy_id",
    "employee_id",
    "borrowdate",
    "expectedreturndate",
)


def screen_loans(
    spark: SparkSession,
    source: Source,
    requests: Feed = None,
    as_of: TimestampLike = defaults.AS_OF,
) -> DataFrame:
    """Flag each loan request as ``accepted`` if its member has no overdue loans.

    This is a dry run of the overdue rule only: ids are not validated, and nothing is stored.
    """
    db = open_library(spark, source)
    distinct_requests = (
        read_feed(db, LOAN_REQUESTS, requests)
        .select("request_id", "member_id", "copy_id")
        .distinct()
    )
    return with_overdue_loans(db, distinct_requests, as_of).select(
        *distinct_requests.columns,
        "overdue_loans",
        (col("overdue_loans") == 0).alias("accepted"),
    )


def check_out(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    requests: Feed = None,
    as_of: TimestampLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Create loans from requests, rejecting those with unknown ids or from members with overdue loans.

    Each new loan gets an id and the serial number of its copy, and the copy is marked as checked out. Returns one row
    per request with its outcome: 'lent', 'blocked' or 'invalid'. With ``strict``, a blocked request raises
    ``OverdueMemberError`` instead and nothing is published.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_REQUESTS, requests)
    idempotency_key = build_idempotency_key("check out", batch, as_of=as_of)
    return publish_once(
        db, target, idempotency_key, partial(apply_requests, db, batch, as_of, strict)
    ).read("report")


def check_out_all_or_nothing(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    requests: Feed = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Create loans atomically per ``batch_id``: one blocked or invalid request fails its whole batch.

    Returns one row per batch with its counts and its outcome: 'stored', 'blocked' or 'invalid'. Every request in
    a failed batch is published as a reject; otherwise valid requests get the reason 'batch_failed'.
    """
    as_of = defaults.resolve_as_of(as_of, target)
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_REQUESTS, requests)
    idempotency_key = build_idempotency_key("check out by batch", batch, as_of=as_of)
    return publish_once(
        db, target, idempotency_key, partial(apply_request_batches, db, batch, as_of)
    ).read("report")


def apply_requests(
    db: Library, requests: DataFrame, as_of: TimestampLike, strict: bool = False
) -> ChangeResult:
    """Create a loan for every valid request. Availability is not checked, so a copy can be checked out twice."""
    validated = _validate_requests(db, requests, as_of)
    if strict:
        require_no_overdue_members(validated)
    outcomes = validated.withColumn(
        "reason", _rejection_reason(col("is_blocked"), col("is_invalid"))
    )
    loans = build_loans(
        db,
        outcomes.filter(isnull("reason")).select("request_id", *_LOAN_COLUMNS),
        order="request_id",
    )

    accepted = loans.select(
        "request_id",
        lit("lent").alias("outcome"),
        col("id").alias("borrow_id"),
        *_LOAN_COLUMNS,
        "serialnumber",
        lit(policy.CHECKED_OUT).alias("availability"),
    )
    rejected = outcomes.dropna(subset="reason").select(
        "request_id", col("reason").alias("outcome"), *_LOAN_COLUMNS
    )
    return finalize_batch(
        store_loans(db, loans),
        LOAN_REQUESTS,
        union_by_name([accepted, rejected]),
        outcomes,
    )


def apply_request_batches(
    db: Library, requests: DataFrame, as_of: TimestampLike
) -> ChangeResult:
    """Create loans for batches whose requests are all valid. Each is validated against the stored tables only."""
    validated = _validate_requests(db, requests, as_of)
    batch_rejection_reason = _rejection_reason(
        col("blocked_requests") > 0, col("invalid_requests") > 0
    )
    is_stored = col("outcome") == "stored"
    batches = stage(
        validated.groupBy("batch_id")
        .agg(
            count("*").alias("requests"),
            count_if("is_blocked").alias("blocked_requests"),
            count_if("is_invalid").alias("invalid_requests"),
        )
        .withColumn("outcome", batch_rejection_reason.otherwise("stored"))
        .withColumn(
            "error_code", when(col("outcome") == "blocked", policy.OVERDUE_ERROR_CODE)
        )
        .withColumn("loans_added", when(is_stored, col("requests")).otherwise(0))
    )
    reason = _rejection_reason(col("is_blocked"), col("is_invalid")).when(
        ~is_stored, "batch_failed"
    )
    outcomes = skew_safe_join(
        validated, batches.select("batch_id", "outcome"), "batch_id"
    ).withColumn("reason", reason)
    loans = build_loans(
        db,
        outcomes.filter(is_stored).select("request_id", *_LOAN_COLUMNS),
        order="request_id",
    )
    return finalize_batch(store_loans(db, loans), LOAN_REQUESTS, batches, outcomes)


def _validate_requests(
    db: Library, requests: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return deduplicated new requests with ``is_blocked`` and ``is_invalid`` flags. ``employee_id`` may be null."""
    new_requests = stage(filter_unapplied_messages(db, LOAN_REQUESTS, requests))
    flagged = flag_references(
        new_requests,
        member_known=("member_id", db.members),
        copy_known=("copy_id", db.bookcopies),
    )
    flagged = flag_parent_exists(
        flagged, "employee_id", db.librarians, "employee_known"
    )
    flagged = with_overdue_loans(scope_to_members(db, new_requests), flagged, as_of)
    is_employee_valid = col("employee_known") | col("employee_id").isNull()
    return stage(
        flagged.select(
            *LOAN_REQUESTS.columns,
            "overdue_loans",
            (col("overdue_loans") > 0).alias("is_blocked"),
            (~(col("member_known") & col("copy_known") & is_employee_valid)).alias(
                "is_invalid"
            ),
        )
    )


def _rejection_reason(is_blocked: Column, is_invalid: Column) -> Column:
    return when(is_blocked, "blocked").when(is_invalid, "invalid")
