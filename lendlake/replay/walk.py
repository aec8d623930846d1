"""Sequential replay logic that Spark operators cannot express: per-book queues and per-member short loans.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

# Step action codes. Steps at the same log position are applied in this order.
RESERVE, BLOCK, UNBLOCK, RETURN = range(4)

STEP_COLUMNS = (
    "book_id",
    "at",
    "action",
    "member_id",
    "since",
    "closes_loan",
    "overdue_from",
    "closed_at",
)
HANDOVER_COLUMNS = ("book_id", "at", "member_id", "overdue_from", "closed_at")
CHECKOUT_COLUMNS = ("member_id", "at", "overdue_from", "closed_at")

_BATCH_ROWS = 10_000


def walk_queues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute handovers from steps sorted by book, position and action."""
    return _apply_per_key(_walk_queue, batches, HANDOVER_COLUMNS)


def walk_checkouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the checkouts not blocked by an earlier granted checkout. Input must be sorted by member and position."""
    return _apply_per_key(_grant_checkouts, batches, CHECKOUT_COLUMNS)


def _apply_per_key(
    process_group: Callable, batches: Iterable[pa.RecordBatch], names: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    steps = chain.from_iterable(
        zip(*(column.to_numpy().tolist() for column in batch.columns), strict=True)
        for batch in batches
    )
    results = chain.from_iterable(
        process_group(group_steps) for _, group_steps in groupby(steps, itemgetter(0))
    )
    while rows := list(islice(results, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(values, pa.int64()) for values in zip(*rows, strict=True)],
            names=names,
        )


def _grant_checkouts(checkouts: Iterable[tuple]) -> Iterator[tuple]:
    not_yet_overdue: list[tuple[int, float]] = []
    blocked_until = 0
    for checkout in checkouts:
        _, position, overdue_from, closed_at = checkout
        while not_yet_overdue and not_yet_overdue[0][0] <= position:
            blocked_until = max(blocked_until, heapq.heappop(not_yet_overdue)[1])
        if blocked_until <= position:
            heapq.heappush(not_yet_overdue, (overdue_from, closed_at or math.inf))
            yield checkout


def _walk_queue(steps: Iterable[tuple]) -> Iterator[tuple]:
    waiting_since: dict[int, int] = {}
    blocked_members: set[int] = set()
    handover_close_positions: set[int] = set()
    # Min-heap of (since, member_id) covering all eligible members. Stale entries are skipped on pop (lazy deletion).
    queue: list[tuple[int, int]] = []

    for (
        book_id,
        position,
        action,
        member_id,
        since,
        closes_loan,
        overdue_from,
        closed_at,
    ) in steps:
        if action == RESERVE:
            if member_id not in waiting_since or since < waiting_since[member_id]:
                waiting_since[member_id] = since
                heapq.heappush(queue, (since, member_id))
        elif action == BLOCK:
            blocked_members.add(member_id)
        elif action == UNBLOCK:
            if member_id in blocked_members and member_id in waiting_since:
                heapq.heappush(queue, (waiting_since[member_id], member_id))
            blocked_members.discard(member_id)
        elif closes_loan or position in handover_close_positions:
            while queue:
                head_since, head_member_id = heapq.heappop(queue)
                if (
                    head_member_id not in blocked_members
                    and waiting_since.get(head_member_id) == head_since
                ):
                    del waiting_since[head_member_id]
                    handover_close_positions.add(closed_at)
                    yield book_id, position, head_member_id, overdue_from, closed_at
                    break
