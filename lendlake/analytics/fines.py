"""Fine percentiles and what-if analysis of alternative fine policies."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from lendlake import policy
from lendlake.functions.loans import is_returned_late, days_late
from lendlake.functions.money import AMOUNT_TYPE, total
from lendlake.operators.relations import with_book, with_loan
from lendlake.sources.library import Source, open_library

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of each quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 2000


class FinePolicy(NamedTuple):
    """A daily fine that accrues after ``grace_days``, up to an optional ``cap``."""

    fine_per_day: Decimal = policy.FINE_PER_DAY
    grace_days: int = 0
    cap: Decimal | None = None


DEFAULT_FINE_POLICIES = (
    FinePolicy(),
    FinePolicy(grace_days=1),
    FinePolicy(grace_days=3),
    FinePolicy(cap=Decimal("50.00")),
    FinePolicy(Decimal("2.50")),
    FinePolicy(Decimal("2.50"), grace_days=3, cap=Decimal("25.00")),
)


def approx_fine_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive fines per category.

    Used to set the threshold for reviewing high fines. Each estimate is an observed value, not an interpolation.
    """
    db = open_library(spark, source)
    fines = with_loan(
        db,
        db.payments.filter(col("fineamount") > 0).select("borrowingid", "fineamount"),
        "copy_id",
    )
    quantiles = percentile_approx(
        "fineamount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_book(db, fines, "category_id")
        .groupBy("category_id")
        .agg(count("*").alias("fine_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def fine_policy_scenarios(
    spark: SparkSession,
    source: Source,
    policies: Sequence[FinePolicy] = DEFAULT_FINE_POLICIES,
) -> DataFrame:
    """Backtest each fine policy on past late returns, reporting the number of fined loans and the total fines.

    Loans are pre-aggregated by days late, so each additional policy adds negligible cost.
    """
    late_returns = open_library(spark, source).borrows.filter(is_returned_late())
    delay_counts = late_returns.groupBy(days_late().alias("days")).agg(
        count("*").alias("loans")
    )
    fined_days = greatest(col("days") - col("grace_days"), lit(0))
    fine = least((fined_days * col("fine_per_day")).cast(AMOUNT_TYPE), "cap")
    return (
        delay_counts.select("*", inline(array(*map(_policy_to_struct, set(policies)))))
        .groupBy(*FinePolicy._fields)
        .agg(
            F.sum(when(fine > 0, col("loans")).otherwise(0)).alias("fined_loans"),
            total(fine * col("loans")).alias("total_fines"),
        )
    )


def _policy_to_struct(terms: FinePolicy) -> Column:
    return struct(
        lit(terms.fine_per_day).cast(AMOUNT_TYPE).alias("fine_per_day"),
        lit(terms.grace_days).alias("grace_days"),
        lit(terms.cap).cast(AMOUNT_TYPE).alias("cap"),
    )
