"""Segment borrowers with k-means on recency, late-return rate and borrowing frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
)

from lendlake import defaults
from lendlake.functions.clock import TimestampLike, calendar_days_between, timestamp_lit
from lendlake.functions.loans import is_returned_late
from lendlake.operators.relations import with_member
from lendlake.sources.library import Library, Source, open_library
from lendlake.sources.scratch import stage

_SEED = 1
_MEMBERS_PER_TASK = 20_000
_MAX_TASKS = 50_000

# Floating-point sums vary in their last digits between runs, so fitted values are rounded for reproducibility.
_ROUNDING_DIGITS = 8


def member_segments(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = defaults.AS_OF,
    num_segments: int = 5,
) -> DataFrame:
    """Assign every borrower to one of ``num_segments`` clusters, numbered from most to least recently active.

    Intended for engagement campaigns. The features are days since the last loan, share of late returns and log loan
    count, each standardized so that none dominates the distance.
    """
    features_df = stage(_build_member_features(open_library(spark, source), as_of))
    num_members = features_df.count()
    if num_members == 0:
        return features_df.withColumn("segment", lit(1))
    scaled_features = _standardize_features(
        features_df, [col("idle_days"), col("late_share"), log("loans")]
    )
    centroids = _fit_centroids(
        features_df,
        scaled_features,
        num_segments,
        tasks=min(num_members // _MEMBERS_PER_TASK + 1, _MAX_TASKS),
    )
    distances = array(
        *(_squared_distance(scaled_features, centroid) for centroid in centroids)
    )
    return features_df.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )


def _build_member_features(db: Library, as_of: TimestampLike) -> DataFrame:
    features_df = (
        db.borrows.dropna(subset="borrowdate")
        .groupBy("member_id")
        .agg(
            count("*").alias("loans"),
            calendar_days_between(F.max("borrowdate"), timestamp_lit(as_of)).alias(
                "idle_days"
            ),
            (count_if(is_returned_late()) / count("*")).alias("late_share"),
        )
    )
    return with_member(db, features_df)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance; a constant feature becomes 0."""
    moments = [
        array(
            F.round(avg(feature), _ROUNDING_DIGITS),
            F.round(stddev_pop(feature), _ROUNDING_DIGITS),
        )
        for feature in features
    ]
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*moments).first(), strict=True
        )
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_segments: int, tasks: int
) -> list[list[float]]:
    # K-means initialization depends on partitioning and row order, so make both deterministic.
    partitioned_df = df.repartition(tasks, "member_id").sortWithinPartitions(
        "member_id"
    )
    train_df = partitioned_df.select(
        array_to_vector(array(*features)).alias("features")
    )
    model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=0.01).fit(train_df)
    return sorted(
        centroid.round(_ROUNDING_DIGITS).tolist() for centroid in model.clusterCenters()
    )


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum(
        (coordinate - value) ** 2
        for coordinate, value in zip(point, centroid, strict=True)
    )
