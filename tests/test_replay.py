"""Tests that the replay produces the same loans as applying the desk events sequentially."""

import random
from datetime import datetime, timedelta

import pytest

from lendlake.defaults import AS_OF
from lendlake.replay import circulation_replay, walk
from lendlake.replay.queues import serve_long_queues, serve_queues
from tests.support.branch import NEWCOMER, PUNCTUAL, build_branch_tables
from tests.support.clerk import ReferenceLibrary, deduplicate_messages
from tests.support.spark import collect_dicts, collect_tuples
from tests.support.tables import to_multiset, read_export, make_rows, write_export


def replay_sequentially(tables):
    reference = ReferenceLibrary(tables)
    new_loans = []
    for event in sorted(
        (event for event in deduplicate_messages(tables["desk_events"]) if event["ts"]),
        key=lambda e: e["ts"],
    ):
        event_time, member_id, copy_id = (
            event["ts"],
            event["member_id"],
            event["copy_id"],
        )
        if event["kind"] == "reserve":
            reference.reserve(max([0, *reference.reserves]) + 1, event)
        elif event["kind"] == "checkout" and reference.knows(
            members=member_id, bookcopies=copy_id
        ):
            if not reference.overdue_loans(member_id, event_time):
                new_loans.append(
                    (
                        event,
                        "checkout",
                        reference.lend(
                            member_id,
                            copy_id,
                            None,
                            event_time,
                            event["expectedreturndate"],
                        ),
                    )
                )
        elif event["kind"] == "return" and reference.knows(bookcopies=copy_id):
            returned_copies = reference.close(
                {
                    loan["id"]: event_time
                    for loan in reference.open_loans("copy_id", copy_id)
                }
            )
            if (
                returned_copies
                and (
                    reserver_id := first_eligible_reserver(
                        reference, reference.copies[copy_id]["book_id"], event_time
                    )
                )
                is not None
            ):
                new_loans.append(
                    (
                        event,
                        "reservation",
                        reference.hand_over(copy_id, reserver_id, event_time),
                    )
                )
    loan_columns = (
        "member_id",
        "copy_id",
        "borrowdate",
        "expectedreturndate",
        "actualreturndate",
    )
    return [
        {"event_id": event["event_id"], "origin": origin}
        | {name: loan[name] for name in loan_columns}
        for event, origin, loan in new_loans
    ]


def first_eligible_reserver(reference, book_id, as_of):
    queue = sorted(
        (row["reservationdate"] or datetime.min, row["member_id"])
        for row in reference.reserves.values()
        if book_id is not None
        and row["book_id"] == book_id
        and reference.knows(members=row["member_id"])
    )
    return next(
        (
            member_id
            for _, member_id in queue
            if not reference.overdue_loans(member_id, as_of)
        ),
        None,
    )


def test_sample_log_matches_sequential_replay(spark, export):
    expected = replay_sequentially(read_export(export("sf0.01")))
    assert {loan["origin"] for loan in expected} == {"checkout", "reservation"}
    assert to_multiset(
        collect_dicts(circulation_replay(spark, export("sf0.01")))
    ) == to_multiset(expected)


def test_edge_case_log_matches_sequential_replay(cluster, odd):
    assert to_multiset(collect_dicts(circulation_replay(cluster, odd))) == to_multiset(
        replay_sequentially(read_export(odd))
    )


def test_empty_log_produces_no_loans(spark, branch):
    assert circulation_replay(spark, branch).isEmpty()


@pytest.mark.parametrize("leg_steps", [4, 1000])
def test_reservations_are_fulfilled_in_order_and_resulting_overdue_loan_blocks_checkout(
    spark, tmp_path, leg_steps
):
    day = [AS_OF + timedelta(days=offset) for offset in range(40)]
    events = make_rows(
        "event_id ts kind member_id copy_id expectedreturndate",
        (1, day[1], "return", None, 20, None),
        (2, day[2], "return", None, 20, None),
        (3, day[16], "checkout", NEWCOMER, 77, day[30]),
        (4, day[17], "checkout", NEWCOMER, 10, day[31]),
        (5, day[17], "return", None, 20, None),
        (6, day[17], "checkout", NEWCOMER, 20, day[31]),
    )
    loans_df = circulation_replay(
        spark,
        write_export(tmp_path, build_branch_tables(desk_events=events)),
        leg_steps=leg_steps,
    )
    assert sorted(collect_tuples(loans_df)) == [
        (1, "reservation", PUNCTUAL, 20, day[1], day[15], day[2]),
        (2, "reservation", NEWCOMER, 20, day[2], day[16], day[17]),
        (3, "checkout", NEWCOMER, 77, day[16], day[30], None),
        (6, "checkout", NEWCOMER, 20, day[17], day[31], None),
    ]


def test_long_chain_of_overdue_checkouts_converges_in_two_passes(
    spark, tmp_path, caplog
):
    # Each loan is immediately overdue and is returned only after the member attempts the next checkout.
    actions = [
        (kind, 1000 + i - lag)
        for i in range(200)
        for kind, lag in (("checkout", 0), ("return", 1))
    ]
    events = [
        (event_id, AS_OF + timedelta(minutes=event_id), *action, NEWCOMER, AS_OF)
        for event_id, action in enumerate(actions, 1)
    ]
    tables = build_branch_tables(
        desk_events=make_rows(
            "event_id ts kind copy_id member_id expectedreturndate", *events
        )
    )
    tables["bookcopies"] += make_rows(
        "id book_id", *((1000 + i, 117) for i in range(200))
    )
    source = write_export(tmp_path, tables)
    with caplog.at_level("INFO", "lendlake.replay"):
        loans = collect_dicts(circulation_replay(spark, source))
    assert len(loans) == 100 and to_multiset(loans) == to_multiset(
        replay_sequentially(read_export(source))
    )
    assert "settled after 2 passes" in caplog.text


def test_loans_due_after_log_ends_need_no_extra_pass(spark, tmp_path, caplog):
    day = [AS_OF + timedelta(days=offset) for offset in range(20)]
    events = make_rows(
        "event_id ts kind member_id copy_id expectedreturndate",
        (1, day[1], "return", None, 20, None),
        (2, day[1], "checkout", NEWCOMER, 77, day[2]),
        (3, day[2], "checkout", NEWCOMER, 10, day[16]),
    )
    source = write_export(tmp_path, build_branch_tables(desk_events=events))
    with caplog.at_level("INFO", "lendlake.replay"):
        loans = collect_dicts(circulation_replay(spark, source))
    assert len(loans) == 3 and to_multiset(loans) == to_multiset(
        replay_sequentially(read_export(source))
    )
    assert "settled after 1 passes" in caplog.text


def random_timeline(num_members):
    rng = random.Random(num_members)
    initial_reservations = [
        (book_id, member_id) for book_id in (1, 2) for member_id in range(num_members)
    ]
    steps = [
        (book_id, 0, walk.RESERVE, member_id, rng.randrange(9), None, None, None)
        for book_id, member_id in initial_reservations
    ]
    next_return_by_copy = {}
    for position in range(300, 0, -1):
        book_id, action = rng.choice([1, 1, 1, 2, 2, 3]), rng.randrange(4)
        if action == walk.RETURN:
            copy_key = book_id, rng.randrange(4)
            steps.append(
                (
                    book_id,
                    position,
                    action,
                    None,
                    None,
                    rng.choice([1, None]),
                    position + 9,
                    next_return_by_copy.get(copy_key),
                )
            )
            next_return_by_copy[copy_key] = position
        else:
            steps.append(
                (
                    book_id,
                    position,
                    action,
                    rng.randrange(num_members),
                    rng.randrange(9),
                    None,
                    None,
                    None,
                )
            )
    return steps


@pytest.mark.parametrize("members", [6, 150])
def test_chunked_queue_processing_matches_unchunked(spark, members):
    schema = ", ".join(f"{name} bigint" for name in walk.STEP_COLUMNS)
    timeline_df = spark.createDataFrame(random_timeline(members), schema)
    unchunked_result = to_multiset(collect_dicts(serve_queues(timeline_df)))
    assert len(unchunked_result) > 20
    assert (
        to_multiset(collect_dicts(serve_long_queues(timeline_df, leg_steps=70)))
        == unchunked_result
    )
