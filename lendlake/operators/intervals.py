"""Temporal joins implemented as a sweep line in time order instead of pairwise comparisons.

The cost is a sort plus the size of the result, even when the data is heavily skewed to one member or copy. Times may
be of any type that Spark can order. Spans are half-open intervals: ``start`` is inclusive and ``end`` is exclusive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    isnull,
    lead,
    least,
    posexplode,
    when,
    zeroifnull,
)

from lendlake.operators.expansion import explode_range
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.running import running_min, with_running_aggregates, running_sum
from lendlake.sources.scratch import stage

# Maximum number of rows per key to process in a single window partition.
MAX_WINDOW_ROWS = 10_000


def with_next_event_time(
    points: DataFrame, events: DataFrame, key: str, time: str, tiebreak: str, name: str
) -> DataFrame:
    """Add the earliest ``time`` in ``events`` that is strictly after each point and has the same ``key``.

    The new column ``name`` is null if there is no such event. ``tiebreak`` orders points with the same time.
    """
    timeline = union_by_name(
        [points, events.select(key, time, col(time).alias("_mark")).distinct()]
    )
    # In descending time order, a point sorts before an event at the same time, so its frame excludes that event.
    running = with_running_aggregates(
        timeline, [key], [desc(time), "_mark", tiebreak], **{name: running_min("_mark")}
    )
    return running.filter(isnull("_mark")).drop("_mark")


def count_active_spans(
    points: DataFrame, spans: DataFrame, key: str, time: str, tiebreak: str
) -> DataFrame:
    """Count the ``active`` spans per ``key`` at each point and at each span boundary.

    ``spans`` has ``key``, ``start`` and ``end``; a null end means open-ended. The result contains the ``points``,
    with a null ``change``, plus one row for each ``key`` and ``time`` at which spans start or end.
    """
    timeline = union_by_name([points, _compute_active_deltas(spans, key, time)])
    return with_running_aggregates(
        timeline,
        [key],
        [time, isnull("change"), tiebreak],
        active=running_sum(zeroifnull("change")),
    )


def compute_occupancy(resources: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Add each resource's ``peak`` number of concurrent spans and ``time_full``, its total time at or over capacity.

    ``spans`` has ``key`` and a numeric ``start`` and ``end``. Each resource's ``capacity`` must be at least 1.
    """
    running = with_running_aggregates(
        _compute_active_deltas(spans, key, "time"),
        [key],
        ["time"],
        active=running_sum("change"),
    )
    is_full = (col("active") >= col("capacity")).cast("int")
    was_full = (col("active") - col("change") >= col("capacity")).cast("int")
    # The total duration of the full periods is the sum of their end times minus the sum of their start times.
    time_full = F.sum((was_full - is_full) * col("time").cast("decimal(20,0)")).cast(
        "bigint"
    )
    occupancy = (
        skew_safe_join(running, resources.select(key, "capacity"), key)
        .groupBy(key)
        .agg(F.max("active").alias("peak"), time_full.alias("time_full"))
    )
    return resources.join(occupancy, key, "left").fillna(0, ["peak", "time_full"])


def find_overlapping_pairs(
    spans: DataFrame, key: str, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return every pair of overlapping spans with the same ``key``.

    ``spans`` has ``key``, a unique ``id``, a ``start`` and a later ``end``. The result has ``key``,
    ``first_id`` (the lower id), ``second_id`` and the ``start`` and ``end`` of the overlap.

    Spans are numbered by start time within each key. The later spans that overlap a given span are exactly those
    that start before it ends, and their numbers form a contiguous range, so only true overlaps are generated.
    """
    spans = stage(_drop_isolated_spans(spans, key, window_rows))
    boundaries = spans.select(
        key, "id", posexplode(array("end", "start")).alias("is_start", "time")
    )
    running = with_running_aggregates(
        boundaries, [key], ["time", "is_start", "id"], started=running_sum("is_start")
    )
    numbered = running.groupBy(key, "id").agg(
        F.min("started").alias("number"),
        F.max("started").alias("last_partner"),
        F.min("time").alias("start"),
        F.max("time").alias("end"),
    )
    earlier_spans = explode_range(
        numbered.drop("start"), col("number") + 1, col("last_partner"), "partner"
    ).select(
        key,
        col("partner").alias("number"),
        col("id").alias("earlier_id"),
        col("end").alias("earlier_end"),
    )
    return earlier_spans.join(numbered, [key, "number"]).select(
        key,
        least("id", "earlier_id").alias("first_id"),
        greatest("id", "earlier_id").alias("second_id"),
        "start",
        least("end", "earlier_end").alias("end"),
    )


def _compute_active_deltas(spans: DataFrame, key: str, time: str) -> DataFrame:
    """Return the net ``change`` in the active span count per key and time, ignoring empty spans."""
    start, end = col("start"), col("end")
    return (
        spans.filter(start.isNotNull() & (end.isNull() | (start < end)))
        .select(key, posexplode(array(start, end)).alias("is_end", time))
        .filter(col(time).isNotNull())
        .groupBy(key, time)
        .agg(F.sum(1 - 2 * col("is_end")).alias("change"))
    )


def _drop_isolated_spans(spans: DataFrame, key: str, window_rows: int) -> DataFrame:
    """Drop spans that overlap nothing, as a cheap pre-filter. Keys too large for one task are left unfiltered."""
    hot_keys = stage(spans.groupBy(key).count().filter(col("count") > window_rows))
    is_hot_key = col("count").isNotNull()
    window = Window.partitionBy(key, when(is_hot_key, col("id"))).orderBy("start", "id")
    overlaps_later = lead("start").over(window) < col("end")
    overlaps_earlier = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) > col("start")
    flagged = skew_safe_join(spans, hot_keys, key, how="left").withColumn(
        "_keep", is_hot_key | overlaps_later | overlaps_earlier
    )
    return flagged.filter("_keep").select(*spans.columns)
