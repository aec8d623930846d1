"""Tests for streaming jobs with out-of-order events, duplicates, varying micro-batches and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from lendlake import SnapshotFolder, open_library, plans, streaming
from lendlake.catalog import JOBS, load_sql_definitions
from lendlake.sources.schemas import DESK_EVENTS
from tests.support.branch import NEWCOMER, SENIOR, TARDY
from tests.support.clerk import ReferenceLibrary, deduplicate_messages
from tests.support.spark import collect_dicts, collect_tuples
from tests.support.tables import (
    query_duckdb,
    at,
    to_multiset,
    read_export,
    make_rows,
    to_arrow,
)


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def deliver(inbox):
    """Return a function that writes a Parquet file to the inbox, using a hidden name until it is complete."""
    file_counter = count()

    def deliver_file(feed, rows):
        parquet.write_table(to_arrow(feed, rows), inbox / ".arriving")
        (inbox / ".arriving").rename(inbox / f"{next(file_counter)}.parquet")

    return deliver_file


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Return a runner that crashes a stream after it publishes a micro-batch but before the checkpoint commit."""
    original_publish = SnapshotFolder.publish

    def publish_and_fail(self, *args, **kwargs):
        original_publish(self, *args, **kwargs)
        raise OSError("made-up power cut")

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(SnapshotFolder, "publish", publish_and_fail)
            job(*args)

    return run


@pytest.mark.parametrize(
    "name", [name for name in streaming.__all__ if name in load_sql_definitions()]
)
def test_result_is_independent_of_batching_and_crashes(
    spark, odd, tmp_path, inbox, deliver, crash_after_publishing, name
):
    feed = "loan_returns" if name == "stream_late_fees" else "desk_events"
    rows = read_export(odd)[feed]
    deliver(feed, rows[0::4])
    deliver(feed, rows[1::4])
    JOBS[name](spark, odd, tmp_path, inbox, files_per_batch=1)
    deliver(feed, rows[2::4] + rows[3::4] + rows[:20])
    crash_after_publishing(JOBS[name], spark, odd, tmp_path, inbox)

    result_df = JOBS[name](spark, odd, tmp_path, inbox)
    assert to_multiset(collect_dicts(result_df)) == to_multiset(
        query_duckdb(odd, load_sql_definitions()[name]).to_pylist()
    )


def apply_sequentially(reference_model, batch, outcomes):
    max_event_time = max(event["ts"] for event in batch if event["ts"])
    required_tables = {
        "reserve": ["members", "books"],
        "return": ["bookcopies"],
        "checkout": ["members", "bookcopies"],
    }
    valid_events = {kind: [] for kind in required_tables}
    for event in deduplicate_messages(batch):
        if event["event_id"] not in outcomes:
            outcomes[event["event_id"]] = "invalid"
            foreign_keys = {
                "members": event["member_id"],
                "books": event["book_id"],
                "bookcopies": event["copy_id"],
            }
            if (
                event["ts"]
                and event["kind"] in required_tables
                and reference_model.knows(
                    **{t: foreign_keys[t] for t in required_tables[event["kind"]]}
                )
            ):
                valid_events[event["kind"]].append(event)

    for event in valid_events["reserve"]:
        is_id_available = event["reserve_id"] is not None and not reference_model.knows(
            reserves=event["reserve_id"]
        )
        outcomes[event["event_id"]] = "queued" if is_id_available else "rejected"
        if is_id_available:
            reference_model.reserve(event["reserve_id"], event)

    return_dates = {}
    for event in sorted(valid_events["return"], key=lambda event: event["ts"]):
        loan_ids = [
            loan["id"]
            for loan in reference_model.open_loans("copy_id", event["copy_id"])
            if loan["id"] not in return_dates
        ]
        outcomes[event["event_id"]] = "closed" if loan_ids else "no_loan"
        return_dates |= dict.fromkeys(loan_ids, event["ts"])
    reference_model.take_back(return_dates, max_event_time)

    accepted_checkouts = [
        event
        for event in valid_events["checkout"]
        if not reference_model.overdue_loans(event["member_id"], max_event_time)
    ]
    for event in valid_events["checkout"]:
        outcomes[event["event_id"]] = (
            "lent" if event in accepted_checkouts else "blocked"
        )
    for event in accepted_checkouts:
        reference_model.lend(
            *(
                event[column]
                for column in (
                    "member_id",
                    "copy_id",
                    "employee_id",
                    "ts",
                    "expectedreturndate",
                )
            )
        )


def test_stream_circulation_matches_reference_model(
    spark, odd, tmp_path, inbox, deliver, crash_after_publishing
):
    tables = read_export(odd)
    events = sorted(tables["desk_events"], key=lambda event: event["received_ts"])
    first_batch = events[:120]
    second_batch = events[100:]
    deliver("desk_events", first_batch)
    streaming.stream_circulation(spark, odd, tmp_path, inbox)
    deliver("desk_events", second_batch)
    crash_after_publishing(streaming.stream_circulation, spark, odd, tmp_path, inbox)
    result_df = streaming.stream_circulation(spark, odd, tmp_path, inbox)

    reference_model = ReferenceLibrary(tables)
    expected_outcomes = {}
    apply_sequentially(reference_model, first_batch, expected_outcomes)
    apply_sequentially(reference_model, second_batch, expected_outcomes)
    assert len(set(expected_outcomes.values())) == 7
    assert sorted(collect_tuples(result_df, "event_id", "outcome")) == sorted(
        expected_outcomes.items()
    )
    assert result_df.filter("is_valid = (outcome = 'invalid')").isEmpty()
    reference_model.assert_agrees_with(open_library(spark, tmp_path))
    rejected_rows = collect_tuples(
        SnapshotFolder(spark, tmp_path).latest.read("rejected_events"),
        "event_id",
        "reason",
    )
    assert sorted(rejected_rows) == sorted(
        row
        for row in expected_outcomes.items()
        if row[1] in ("invalid", "rejected", "blocked")
    )


def test_stream_circulation_handles_batch_with_only_null_timestamps(
    spark, branch, tmp_path, inbox, deliver
):
    deliver("desk_events", make_rows("event_id kind copy_id", (1, "return", 20)))
    assert collect_tuples(
        streaming.stream_circulation(spark, branch, tmp_path, inbox)
    ) == [(1, "return", False, "invalid")]


def test_stream_circulation_does_not_duplicate_reservation_from_batch_job(
    spark, branch, tmp_path, inbox, deliver
):
    event = (1, at("2025-05-01"), "reserve", TARDY, 117, 15)
    deliver(
        "desk_events", make_rows("event_id ts kind member_id book_id reserve_id", event)
    )
    plans.add_reservations(spark, branch, tmp_path, inbox)
    assert collect_tuples(
        streaming.stream_circulation(spark, tmp_path, tmp_path, inbox), "outcome"
    ) == [("queued",)]
    assert sorted(collect_tuples(open_library(spark, tmp_path).reserves, "id")) == [
        (1,),
        (2,),
        (15,),
    ]


def test_stream_circulation_resumes_from_saved_copy_without_reapplying_events(
    spark, branch, tmp_path, inbox, deliver
):
    live_dir = tmp_path / "live"
    copy_dir = tmp_path / "copy"
    events = [
        (1, at("2025-04-16"), "return", None, 11),
        (2, at("2025-04-17"), "checkout", NEWCOMER, 11),
    ]
    deliver("desk_events", make_rows("event_id ts kind member_id copy_id", *events))
    streaming.stream_circulation(spark, branch, live_dir, inbox)
    plans.save_tables(spark, live_dir, copy_dir)
    deliver("desk_events", make_rows("event_id ts kind member_id copy_id", *events))
    outcomes_df = streaming.stream_circulation(spark, copy_dir, copy_dir, inbox)
    assert sorted(collect_tuples(outcomes_df, "event_id", "outcome")) == [
        (1, "closed"),
        (2, "lent"),
    ]
    loans_df = open_library(spark, copy_dir).borrows.filter("copy_id = 11")
    assert sorted(collect_tuples(loans_df, "id", "actualreturndate")) == [
        (2, at("2025-04-16")),
        (6, None),
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("stream_availability", "copy_id"),
        ("stream_desk_workload", "kind"),
        ("stream_circulation", "ts"),
    ],
)
def test_file_with_missing_column_fails_stream(
    spark, branch, tmp_path, inbox, deliver, name, column
):
    events = make_rows("event_id ts kind copy_id", (1, at("2025-05-01"), "return", 20))
    deliver("desk_events", events)
    parquet.write_table(
        to_arrow("desk_events", events).drop_columns(column), inbox / "faulty.parquet"
    )
    with pytest.raises(
        StreamingQueryException,
        match=f"desk_events.{column} is missing from .*faulty.parquet",
    ):
        JOBS[name](spark, branch, tmp_path, inbox)
    assert SnapshotFolder(spark, tmp_path).latest.version == 1


def test_late_event_is_counted_once_without_state_store(
    spark, branch, tmp_path, inbox, deliver
):
    old_event, late_event, new_event = (
        (event_id, at(f"2025-05-{day}"), "return", SENIOR)
        for event_id, day in enumerate(["01", "01", "10"])
    )
    for events in ([old_event, new_event], [late_event, old_event], [late_event]):
        deliver("desk_events", make_rows("event_id ts kind employee_id", *events))
    workload_df = streaming.stream_desk_workload(
        spark, branch, tmp_path, inbox, files_per_batch=1
    )
    assert sorted(collect_tuples(workload_df, "hour_start", "return_count")) == [
        (at("2025-05-01"), 2),
        (at("2025-05-10"), 1),
    ]
    assert not list(tmp_path.glob("_streams/*/state"))


def test_late_event_for_on_time_return_retracts_overdue_alert(
    spark, branch, tmp_path, inbox, deliver
):
    columns = "event_id ts kind copy_id expectedreturndate"
    checkout_event = (1, at("2025-05-01"), "checkout", 77, at("2025-05-15"))
    later_event = (2, at("2025-05-20"), "", None, None)
    deliver("desk_events", make_rows(columns, checkout_event, later_event))
    assert collect_tuples(
        streaming.stream_overdue_alerts(spark, branch, tmp_path, inbox), "event_id"
    ) == [(1,)]
    deliver(
        "desk_events", make_rows(columns, (3, at("2025-05-15"), "return", 77, None))
    )
    assert (
        collect_tuples(streaming.stream_overdue_alerts(spark, branch, tmp_path, inbox))
        == []
    )


def test_late_arriving_return_event_unblocks_checkout(
    spark, branch, tmp_path, inbox, deliver
):
    columns = "event_id ts kind member_id borrow_id"
    deliver(
        "desk_events",
        make_rows(columns, (1, at("2025-05-01"), "checkout", TARDY, None)),
    )
    assert collect_tuples(
        streaming.stream_checkout_screening(spark, branch, tmp_path, inbox), "accepted"
    ) == [(False,)]
    deliver("desk_events", make_rows(columns, (2, at("2025-05-01"), "return", None, 1)))
    assert collect_tuples(
        streaming.stream_checkout_screening(spark, branch, tmp_path, inbox), "accepted"
    ) == [(True,)]


def test_queues_are_initialized_from_stored_reservations(
    spark, branch, tmp_path, inbox
):
    queues_df = streaming.stream_reservation_queues(spark, branch, tmp_path, inbox)
    assert collect_tuples(queues_df, "book_id", "waiting_members", "waiting_since") == [
        (105, 2, at("2025-04-01"))
    ]


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, branch, tmp_path, inbox, deliver
):
    def get_published_version():
        snapshot = SnapshotFolder(spark, tmp_path).latest
        return 0 if snapshot is None else snapshot.version

    stream_df = spark.readStream.schema(DESK_EVENTS.ddl).parquet(str(inbox))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_availability,
            spark,
            branch,
            tmp_path,
            stream_df,
            interval="100 milliseconds",
        )
        try:
            for event_id, kind in enumerate(["checkout", "return"]):
                deliver(
                    "desk_events",
                    make_rows(
                        "event_id ts kind copy_id",
                        (event_id, at("2025-05-01"), kind, 77),
                    ),
                )
                deadline = time.monotonic() + 60
                while (
                    get_published_version() < event_id + 2
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(
        future.result(), "copy_id", "availability", "last_event_id"
    ) == [(77, 1, 1)]
