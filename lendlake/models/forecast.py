"""Forecast weekly loans per category from a linear trend and yearly seasonality.

All categories are fitted by ridge regression with the same design matrix, so each forecast is the same weighted sum
of the category's weekly counts. The weights depend only on the calendar, and Spark applies them in one aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from lendlake import defaults
from lendlake.functions.clock import (
    TimestampLike,
    calendar_days_between,
    timestamp_lit,
    to_datetime,
)
from lendlake.operators.relations import get_copies_with_books
from lendlake.sources.library import Source, open_library
from lendlake.sources.scratch import stage

_WEEKS_PER_YEAR = 365.25 / 7

# Ridge penalties for the intercept, trend and two seasonal terms. Half a year of weekly data outweighs them.
_RIDGE_PENALTIES = (0.0, 0.5, 2.0, 2.0)


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = defaults.FORECAST_START,
    weeks: int = 12,
    as_of: TimestampLike = defaults.AS_OF,
) -> DataFrame:
    """Forecast each category's loans for ``weeks`` weeks from the ``start`` date, training on all loans before it.

    The same model handles any history length: with little data, trend and seasonality shrink towards zero and the
    forecast approaches the mean. ``actual_loans`` is the observed count for weeks completed by ``as_of``, else null.
    """
    db = open_library(spark, source)
    start_date = to_datetime(start).date()
    week = col("week")
    loans = db.borrows.select(
        "copy_id",
        floor(calendar_days_between(timestamp_lit(start_date), "borrowdate") / 7).alias(
            "week"
        ),
    )
    weekly_counts = stage(
        loans.filter(week < weeks)
        .join(get_copies_with_books(db, "category_id"), "copy_id")
        .groupBy("category_id", "week")
        .agg(count("*").alias("loans"))
    )
    (first_week,) = weekly_counts.agg(least(F.min("week"), lit(-1))).first()
    forecasts = (
        weekly_counts.join(_compute_forecast_weights(spark, first_week, weeks), "week")
        .groupBy("category_id", col("forecast_week").alias("week"))
        .agg(F.sum(col("loans") * col("weight")).cast("double").alias("forecast"))
    )
    completed_weeks = (to_datetime(as_of).date() - start_date).days // 7
    return (
        db.categories.select(
            col("id").alias("category_id"),
            explode(lit(list(range(weeks)))).alias("week"),
        )
        .join(forecasts, ["category_id", "week"], "left")
        .join(weekly_counts, ["category_id", "week"], "left")
        .select(
            "category_id",
            date_add(timestamp_lit(start_date), week * 7).alias("week_start"),
            greatest("forecast", lit(0.0)).alias("forecast_loans"),
            when(week < completed_weeks, zeroifnull("loans")).alias("actual_loans"),
        )
    )


def _compute_forecast_weights(
    spark: SparkSession, first_week: int, horizon: int
) -> DataFrame:
    """Return the ``weight`` of each past ``week`` in each ``forecast_week``, as a decimal for deterministic sums."""
    past_weeks = np.arange(first_week, 0)
    future_weeks = np.arange(horizon)
    x_train = _build_design_matrix(past_weeks)
    weights = _build_design_matrix(future_weeks) @ np.linalg.solve(
        x_train.T @ x_train + np.diag(_RIDGE_PENALTIES), x_train.T
    )
    table = pa.table(
        {
            "forecast_week": np.repeat(future_weeks, len(past_weeks)),
            "week": np.tile(past_weeks, horizon),
            "weight": weights.ravel(),
        }
    )
    return spark.createDataFrame(table).withColumn(
        "weight", col("weight").cast("decimal(12,10)")
    )


def _build_design_matrix(weeks: np.ndarray) -> np.ndarray:
    years = weeks / _WEEKS_PER_YEAR
    return np.column_stack(
        [
            np.ones_like(years),
            years,
            np.sin(2 * np.pi * years),
            np.cos(2 * np.pi * years),
        ]
    )
