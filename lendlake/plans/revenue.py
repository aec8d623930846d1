"""Materialized monthly revenue table, refreshed incrementally by applying deltas for changed loans.

Alongside the aggregates, the target stores their inputs: the file lists of ``borrows`` and ``payments``, and the
return date overrides from all batches so far, each paired with the source date that it replaces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, when

from lendlake.functions.loans import return_year_month
from lendlake.functions.money import is_paid, total
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import join_parent
from lendlake.plans.publishing import build_idempotency_key, origin
from lendlake.reports.payments import REVENUE_COLUMNS
from lendlake.rules.returns import get_earliest_return_dates
from lendlake.sources.feeds import Feed, read_feed
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.schemas import LOAN_RETURNS
from lendlake.sources.scratch import scratch_scope, stage
from lendlake.sources.snapshots import Snapshot, Tables
from lendlake.sources.table import Table, join_on_keys
from lendlake.sources.targets import Target, open_target, require_up_to_date

REVENUE_TABLE = "monthly_revenue"

_MONTH_COLUMNS = ("year", "month")
_OUTPUT_COLUMNS = (*_MONTH_COLUMNS, "payment_count", *REVENUE_COLUMNS)

# Maps each input table to its loan id column.
_INPUT_LOAN_KEYS = {"borrows": "id", "payments": "borrowingid"}


def monthly_revenue_refresh(
    spark: SparkSession, source: Source, target: Target = None, returns: Feed = None
) -> DataFrame:
    """Refresh the monthly revenue table with a batch of returns, and flag the months that changed.

    The result matches the revenue report on ``source`` with the returns from this and all earlier batches applied.
    Each loan uses its earliest scan until its return date changes in the source. The table is fully rebuilt on the
    first run and whenever the source export has been replaced. Other runs are incremental and reprocess only the
    loans that are in the batch or may have changed in the source since the last refresh.
    """
    db = open_library(spark, source)
    batch = read_feed(db, LOAN_RETURNS, returns)
    snapshots = open_target(db, target)
    if snapshots.latest is None or REVENUE_TABLE not in snapshots.latest:
        require_up_to_date(db, snapshots)
        snapshots.publish(_build_initial_tables(db), "store monthly revenue")
    change_key = build_idempotency_key(
        f"refresh the monthly revenue of {origin(db)}", batch
    )
    with scratch_scope():
        snapshot = snapshots.find(change_key) or snapshots.publish(
            _refresh_tables(snapshots.latest, db, batch), change_key
        )
    return snapshot.read("report")


def _build_initial_tables(db: Library) -> Tables:
    empty_dates = Table.empty(
        db.spark, "id bigint, scanned timestamp_ntz, overridden timestamp_ntz"
    )
    revenue = _aggregate_by_month(
        _build_revenue_deltas(db, db.borrows, empty_dates.rows, sign=1)
    )
    return {
        **{name: db.table(name) for name in _INPUT_LOAN_KEYS},
        "return_dates": empty_dates,
        REVENUE_TABLE: revenue,
    }


def _refresh_tables(snapshot: Snapshot, db: Library, returns: DataFrame) -> Tables:
    old_dates = snapshot.table("return_dates")
    old_revenue = snapshot.table(REVENUE_TABLE)
    scans = get_earliest_return_dates(returns).toDF("id", "scanned")
    if all(map(snapshot.is_intact, _INPUT_LOAN_KEYS)):
        old_db = Library.from_snapshot(snapshot)
        candidate_ids = stage(
            union_by_name([scans, *_get_loan_ids_in_changed_files(old_db, db)])
            .select("id")
            .distinct()
        )
        loans, old_loans, old_overrides = (
            df.join(candidate_ids, "id", "left_semi")
            for df in (db.borrows, old_db.borrows, old_dates.rows)
        )
        new_overrides = stage(_resolve_return_dates(loans, old_overrides, scans))
        return_dates = old_dates.delete(candidate_ids).insert(new_overrides)
        entries = union_by_name(
            [
                old_revenue.rows,
                _build_revenue_deltas(old_db, old_loans, old_overrides, sign=-1),
                _build_revenue_deltas(db, loans, new_overrides, sign=1),
            ]
        )
    else:
        return_dates = stage(_resolve_return_dates(db.borrows, old_dates.rows, scans))
        # Add a zero-count row for every stored month, so that months with no remaining bills are detected.
        stored_months = old_revenue.rows.select(
            *_MONTH_COLUMNS, lit(0).alias("payment_count")
        )
        entries = union_by_name(
            [stored_months, _build_revenue_deltas(db, db.borrows, return_dates, sign=1)]
        )
    monthly_totals = stage(_aggregate_by_month(entries))

    affected_months = join_on_keys(monthly_totals, old_revenue.rows, "left_anti")
    has_payments = col("payment_count") > 0
    current_df = monthly_totals.filter(has_payments).select(*_OUTPUT_COLUMNS)
    previous_df = old_revenue.rows.select(*_OUTPUT_COLUMNS)
    unchanged_df = join_on_keys(current_df, previous_df, "left_semi").withColumn(
        "changed", lit(False)
    )
    changed_df = join_on_keys(current_df, previous_df, "left_anti").withColumn(
        "changed", lit(True)
    )
    return {
        **{name: db.table(name) for name in _INPUT_LOAN_KEYS},
        "return_dates": return_dates,
        REVENUE_TABLE: old_revenue.delete(
            affected_months.select(*_MONTH_COLUMNS)
        ).insert(affected_months.filter(has_payments)),
        "report": unchanged_df.unionByName(changed_df),
    }


def _resolve_return_dates(
    loans: DataFrame, old_dates: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return the earliest scan per loan, discarding old overrides whose source return date has since changed."""
    source_date = col("actualreturndate")
    dates = union_by_name([old_dates, scans.withColumn("is_new", lit(True))]).join(
        loans.select("id", source_date), "id"
    )
    valid_dates = dates.filter(
        col("is_new") | source_date.eqNullSafe(col("overridden"))
    )
    return valid_dates.groupBy("id").agg(
        F.min("scanned").alias("scanned"), F.min(source_date).alias("overridden")
    )


def _get_loan_ids_in_changed_files(old_db: Library, new_db: Library) -> list[DataFrame]:
    """Return the ids of loans with a loan or bill row in a file added or removed between the two versions."""
    return [
        left.table(name)
        .unshared_rows(right.table(name))
        .select(col(loan_key).alias("id"))
        for name, loan_key in _INPUT_LOAN_KEYS.items()
        for left, right in ((old_db, new_db), (new_db, old_db))
    ]


def _build_revenue_deltas(
    db: Library, loans: DataFrame, return_dates: DataFrame, sign: int
) -> DataFrame:
    """Build one monthly revenue delta per paid bill of the given loans. A negative ``sign`` retracts the bill."""
    loan_months = loans.join(return_dates, "id", "left").select(
        "id", *return_year_month(coalesce("scanned", "actualreturndate"))
    )
    paid_bills = db.payments.filter(is_paid()).select(
        "borrowingid", *REVENUE_COLUMNS.values()
    )
    return join_parent(paid_bills, "borrowingid", loan_months, *_MONTH_COLUMNS).select(
        *_MONTH_COLUMNS,
        lit(sign).alias("payment_count"),
        *((sign * col(amount)).alias(name) for name, amount in REVENUE_COLUMNS.items()),
        *(
            nvl2(amount, lit(sign), lit(0)).alias(f"{name}_terms")
            for name, amount in REVENUE_COLUMNS.items()
        ),
    )


def _aggregate_by_month(entries: DataFrame) -> DataFrame:
    """Sum revenue by month, tracking non-null counts to distinguish a 0.00 total from one with no values left."""
    non_null_counts = {name: F.sum(f"{name}_terms") for name in REVENUE_COLUMNS}
    return entries.groupBy(*_MONTH_COLUMNS).agg(
        F.sum("payment_count").alias("payment_count"),
        *(
            when(count > 0, total(name)).alias(name)
            for name, count in non_null_counts.items()
        ),
        *(count.alias(f"{name}_terms") for name, count in non_null_counts.items()),
    )
