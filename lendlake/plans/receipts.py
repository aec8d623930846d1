"""Job that marks bills as paid from payment receipts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from lendlake import policy
from lendlake.operators.joins import join_parent, skew_safe_join
from lendlake.plans.publishing import (
    ChangeResult,
    build_idempotency_key,
    publish_once,
    finalize_batch,
)
from lendlake.rules.deliveries import filter_unapplied_messages
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import PAYMENT_RECEIPTS
from lendlake.sources.scratch import stage
from lendlake.sources.targets import Target


def record_payments(
    spark: SparkSession, source: Source, target: Target = None, receipts: Feed = None
) -> DataFrame:
    """Mark bills with a matching receipt as paid, so they count as revenue instead of outstanding debt.

    The receipt amount must equal the bill total. Returns one row per receipt with its outcome: 'paid',
    'unknown_bill', 'wrong_amount', or 'already_paid', which also covers duplicate receipts for the same bill.
    """
    db = open_library(spark, source)
    batch = read_feed(db, PAYMENT_RECEIPTS, receipts)
    change_key = build_idempotency_key("record payments", batch)
    return publish_once(
        db, target, change_key, partial(apply_receipts, db, batch)
    ).read("report")


def apply_receipts(db: Library, receipts: DataFrame) -> ChangeResult:
    """Settle each unpaid bill with the matching receipt that has the lowest ``receipt_id``."""
    new_receipts = filter_unapplied_messages(db, PAYMENT_RECEIPTS, receipts)
    bills = db.payments.select(
        col("paymentid").alias("id"), struct("totalamount", "status").alias("bill")
    )
    validation_error = (
        when(isnull("bill"), "unknown_bill")
        .when(col("bill.status") == policy.PAID, "already_paid")
        .when(col("amount") == col("bill.totalamount"), None)
        .otherwise("wrong_amount")
    )
    checked_df = stage(
        join_parent(new_receipts, "paymentid", bills, "bill", how="left").select(
            *new_receipts.columns, validation_error.alias("reason")
        )
    )

    first_receipts = (
        checked_df.filter(isnull("reason"))
        .groupBy("paymentid")
        .agg(F.min("receipt_id").alias("settled_by"))
    )
    paid_bills = db.payments.join(first_receipts, "paymentid", "left_semi").withColumn(
        "status", lit(policy.PAID)
    )
    reason = coalesce(
        "reason", when(col("receipt_id") > col("settled_by"), "already_paid")
    )
    validated_df = skew_safe_join(
        checked_df, first_receipts, "paymentid", how="left"
    ).withColumn("reason", reason)
    report = validated_df.select(
        *new_receipts.columns, coalesce("reason", lit("paid")).alias("outcome")
    )
    return finalize_batch(
        db.update("payments", stage(paid_bills)), PAYMENT_RECEIPTS, report, validated_df
    )
