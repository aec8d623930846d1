"""Predict which loans will be returned late.

A logistic regression learns the effects of category, membership type and loan length. Each member then gets an
individual offset, shrunk towards zero when they have few loans (a random intercept, fitted by one Newton
step). Both are fitted on counts, so the loans are aggregated once and never iterated over.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, calendar_days_between, timestamp_lit
from lendlake.functions.loans import is_returned_late, is_open
from lendlake.functions.text import normalize_text
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.relations import get_copies_with_books
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.scratch import stage

_FEATURE_COLUMNS = ["category", "membership", "loan_days"]
_NUM_HASHED_FEATURES = 1 << 14
_RIDGE_PENALTY = 0.01

# Prior variance of a member's offset on the log-odds scale.
_MEMBER_VARIANCE = 0.6

# Store probabilities as decimals so that sums do not depend on task completion order.
_PROBABILITY_TYPE = "decimal(7,6)"


def late_return_risk(
    spark: SparkSession,
    source: Source,
    history_end: TimestampLike = defaults.HISTORY_END,
    as_of: TimestampLike = defaults.AS_OF,
) -> DataFrame:
    """Predict the late-return probability of each loan started on or after ``history_end``, to target reminders.

    The model is trained only on loans started and due before ``history_end``, whose labels were known by then.
    ``is_late`` is the observed outcome for loans due before ``as_of``.
    """
    loans = _get_loan_features(open_library(spark, source))
    cutoff = timestamp_lit(history_end)
    due_date = col("expectedreturndate")
    history = stage(
        loans.filter((col("borrowdate") < cutoff) & (due_date < cutoff))
        .groupBy("member_id", *_FEATURE_COLUMNS)
        .agg(count("*").alias("loans"), count_if("ran_late").alias("late"))
    )
    recent_loans = stage(loans.filter(col("borrowdate") >= cutoff))
    rates = stage(
        _predict_late_rates(
            history,
            history.select(_FEATURE_COLUMNS)
            .unionByName(recent_loans.select(_FEATURE_COLUMNS))
            .distinct(),
        )
    )

    odds = col("rate") / (1 - col("rate")) * exp(zeroifnull("offset"))
    offsets = _estimate_member_offsets(history.join(rates, _FEATURE_COLUMNS))
    return skew_safe_join(
        recent_loans.join(rates, _FEATURE_COLUMNS), offsets, "member_id", how="left"
    ).select(
        col("id").alias("borrow_id"),
        when(due_date < timestamp_lit(as_of), col("ran_late")).alias("is_late"),
        (odds / (1 + odds)).alias("risk"),
    )


def _get_loan_features(db: Library) -> DataFrame:
    """Return features for loans with borrow and due dates. Missing feature values are encoded as empty strings."""
    date_cols = ["borrowdate", "expectedreturndate"]
    ran_late = is_open() | is_returned_late()
    loans = db.borrows.dropna(subset=date_cols).select(
        "id", "member_id", "copy_id", *date_cols, ran_late.alias("ran_late")
    )
    loans = loans.join(
        get_copies_with_books(db, col("category_id").alias("category")),
        "copy_id",
        "left",
    )
    memberships = db.members.select(
        col("id").alias("member_id"),
        normalize_text("membershiptype").alias("membership"),
    )
    loans = skew_safe_join(loans, memberships, "member_id", how="left")
    return (
        loans.withColumn(
            "loan_days", calendar_days_between("borrowdate", "expectedreturndate")
        )
        .withColumns(
            {
                feature: coalesce(col(feature).cast("string"), lit(""))
                for feature in _FEATURE_COLUMNS
            }
        )
        .drop("copy_id", "book_id")
    )


def _predict_late_rates(history: DataFrame, combinations: DataFrame) -> DataFrame:
    """Fit the regression on ``history`` and predict the late-return ``rate`` for each feature combination."""
    counts = history.groupBy(_FEATURE_COLUMNS).agg(
        F.sum("loans").alias("loans"), F.sum("late").alias("late")
    )
    # Add one late and one on-time loan with null features as a prior, so the fit works even if a class is missing.
    prior = history.sparkSession.range(1, numPartitions=1).select(
        lit(2).alias("loans"), lit(1).alias("late")
    )
    train_df = counts.unionByName(prior, allowMissingColumns=True).select(
        *_FEATURE_COLUMNS,
        posexplode(array(col("loans") - col("late"), "late")).alias("label", "weight")
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = LogisticRegression(weightCol="weight", regParam=_RIDGE_PENALTY).fit(
        hasher.transform(train_df)
    )
    late_probability = vector_to_array(col("probability"))[1]
    rate = greatest(least(late_probability, lit(0.999)), lit(0.001)).cast(
        _PROBABILITY_TYPE
    )
    return model.transform(hasher.transform(combinations)).select(
        *_FEATURE_COLUMNS, rate.alias("rate")
    )


def _estimate_member_offsets(history: DataFrame) -> DataFrame:
    expected_late = col("loans") * col("rate")
    residual = F.sum(col("late") - expected_late).cast("double")
    fisher_information = F.sum(expected_late * (1 - col("rate"))).cast("double")
    return history.groupBy("member_id").agg(
        (residual / (fisher_information + 1 / _MEMBER_VARIANCE)).alias("offset")
    )
