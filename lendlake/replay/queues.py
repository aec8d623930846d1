"""Serve each book's reservation queue from its timeline, with bounded per-book state in each task.

Books are independent and run in parallel. Within a book each handover depends on the previous one, so a
timeline that is too long for one task is processed in sequential chunks. Queue state is carried between chunks
in DataFrames, and each chunk receives only the subset of that state it could need.
"""

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, nullifzero, when

from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import skew_safe_join, semi_join
from lendlake.operators.running import ranked
from lendlake.replay import walk
from lendlake.sources.scratch import stage

# A chunk of this size takes a few seconds to process and at most about a gigabyte of memory.
MAX_STEPS_PER_CHUNK = 2_000_000

_RESERVER_KEY = ["book_id", "member_id"]

cloudpickle.register_pickle_by_value(walk)


def serve_queues(timeline: DataFrame) -> DataFrame:
    """Compute and stage the handovers: returns that fulfill a reservation, with the recipient's ``member_id``.

    ``timeline`` has ``book_id``, ``at`` and ``action``. Reservations also have ``member_id`` and ``since``, and block
    status steps have ``member_id``. Returns have ``closes_loan``, set if they close a stored loan or a checkout, and
    the ``overdue_from`` and ``closed_at`` of the loan they may open. The caller must ensure that each book's steps
    fit in one task.
    """
    return apply_walker(
        timeline.select(*walk.STEP_COLUMNS), walk.walk_queues, walk.HANDOVER_COLUMNS
    )


def apply_walker(
    steps: DataFrame, walker: Callable, output_columns: Sequence[str]
) -> DataFrame:
    """Partition ``steps`` by the first column, sort by the first three, and stream them through ``walker``."""
    sorted_steps = steps.repartition(steps.columns[0]).sortWithinPartitions(
        *steps.columns[:3]
    )
    # Walkers require non-null integers. No event has position 0, so it is a safe sentinel for null.
    loans = sorted_steps.fillna(0).mapInArrow(
        walker, ", ".join(f"{name} bigint" for name in output_columns)
    )
    return stage(
        loans.withColumns(
            {name: nullifzero(name) for name in ("overdue_from", "closed_at")}
        )
    )


def serve_long_queues(
    timeline: DataFrame, leg_steps: int = MAX_STEPS_PER_CHUNK
) -> DataFrame:
    """Compute handovers like ``serve_queues``, splitting timelines longer than ``leg_steps`` into chunks."""
    timeline = stage(timeline)
    oversized_books = stage(
        timeline.groupBy("book_id").count().filter(col("count") > leg_steps)
    )
    single_chunk_handovers = serve_queues(
        skew_safe_join(timeline, oversized_books, "book_id", how="left_anti")
    )
    (max_timeline_length,) = oversized_books.agg(F.max("count")).first()
    if max_timeline_length is None:
        return single_chunk_handovers
    steps = ranked(
        semi_join(timeline, oversized_books, "book_id"),
        ["book_id"],
        ["at", "action", "member_id"],
        "step",
    )
    return single_chunk_handovers.unionByName(
        _walk_in_chunks(steps, max_timeline_length, leg_steps)
    )


def _walk_in_chunks(
    steps: DataFrame, max_timeline_length: int, leg_steps: int
) -> DataFrame:
    """Process ``steps`` chunk by chunk, carrying forward the queue state and the open handovers."""
    chunk = steps.filter(col("step") <= leg_steps)
    chunk_handovers = [serve_queues(chunk)]
    previous_steps = chunk
    open_handovers = None
    for offset in range(leg_steps, max_timeline_length, leg_steps):
        open_handovers = (
            chunk_handovers[-1]
            if open_handovers is None
            else open_handovers.unionByName(chunk_handovers[-1])
        )
        processed_positions = chunk.select(col("at").alias("closed_at"))
        open_handovers = stage(
            open_handovers.dropna(subset="closed_at").join(
                processed_positions, "closed_at", "left_anti"
            )
        )
        chunk = steps.filter(col("step").between(offset + 1, offset + leg_steps))
        state = stage(
            _compute_reserver_state(
                semi_join(previous_steps, chunk, "book_id"), chunk_handovers[-1]
            )
        )
        chunk_handovers.append(
            serve_queues(
                union_by_name(
                    [
                        _build_restore_steps(state, chunk, leg_steps),
                        _mark_handover_returns(chunk, open_handovers),
                    ]
                )
            )
        )
        previous_steps = union_by_name([_state_to_steps(state), chunk])
    return union_by_name(chunk_handovers)


def _compute_reserver_state(
    previous_steps: DataFrame, handovers: DataFrame
) -> DataFrame:
    """Compute each reserver's state after ``previous_steps``: ``since`` (null if not waiting) and ``is_blocked``."""
    action, position = col("action"), col("at")
    last_served = handovers.groupBy(_RESERVER_KEY).agg(F.max("at").alias("served_at"))
    is_pending = (action == walk.RESERVE) & (
        isnull("served_at") | (position > col("served_at"))
    )
    return (
        skew_safe_join(
            previous_steps.filter(action != walk.RETURN),
            last_served,
            *_RESERVER_KEY,
            how="left",
        )
        .groupBy(_RESERVER_KEY)
        .agg(
            F.min(when(is_pending, col("since"))).alias("since"),
            max_by(action, when(action != walk.RESERVE, position))
            .eqNullSafe(walk.BLOCK)
            .alias("is_blocked"),
        )
    )


def _build_restore_steps(
    state: DataFrame, chunk: DataFrame, leg_steps: int
) -> DataFrame:
    """Build the steps that restore state for the members in ``chunk`` and those at the front of each queue.

    Each step makes at most one member ineligible, so a chunk cannot reach beyond the first ``leg_steps`` entries.
    """
    eligible = state.filter(col("since").isNotNull() & ~col("is_blocked"))
    queue_front = ranked(eligible, ["book_id"], ["since", "member_id"], "place").filter(
        col("place") <= leg_steps
    )
    return _state_to_steps(
        queue_front.drop("place").unionByName(semi_join(state, chunk, *_RESERVER_KEY))
    )


def _state_to_steps(state: DataFrame) -> DataFrame:
    """Convert ``state`` to equivalent synthetic steps positioned before the start of the log."""
    reserve_steps = state.dropna(subset="since").withColumn("action", lit(walk.RESERVE))
    block_steps = state.filter("is_blocked").withColumn("action", lit(walk.BLOCK))
    return reserve_steps.unionByName(block_steps).withColumn("at", lit(-1))


def _mark_handover_returns(chunk: DataFrame, handovers: DataFrame) -> DataFrame:
    """Set ``closes_loan`` on the returns that close a handover from an earlier chunk."""
    close_positions = handovers.select(
        col("closed_at").alias("at"), lit(1).alias("is_awaited")
    )
    return chunk.join(close_positions, "at", "left").withColumn(
        "closes_loan", coalesce("is_awaited", "closes_loan")
    )
