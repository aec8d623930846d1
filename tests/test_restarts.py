"""Tests that batch jobs can be interrupted, rerun and chained without losing or duplicating changes."""

from decimal import Decimal

import pytest

from lendlake import (
    ConflictError,
    SnapshotFolder,
    audits,
    defaults,
    open_library,
    plans,
    reports,
)
from lendlake.defaults import AS_OF
from lendlake.sources.location import Location
from lendlake.sources.schemas import TABLES
from tests.support.branch import NEWCOMER, PUNCTUAL, SCHOOL, TARDY, build_branch_tables
from tests.support.spark import make_feed_df, collect_dicts, collect_tuples
from tests.support.tables import at, to_multiset, read_export, make_rows, write_export


def requests(spark, *member_ids):
    rows = [(member_id, 1, member_id, 77) for member_id in member_ids]
    return make_feed_df(
        spark, "loan_requests", "request_id batch_id member_id copy_id", *rows
    )


def get_new_borrowers(spark, folder):
    return sorted(
        member_id
        for (member_id,) in collect_tuples(
            open_library(spark, folder).borrows.filter("id > 5"), "member_id"
        )
    )


def power_cut(*_):
    raise OSError("made-up power cut")


def test_interrupted_job_publishes_nothing_and_can_be_rerun(
    spark, branch, tmp_path, monkeypatch
):
    batch_df = requests(spark, NEWCOMER)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "create_text", power_cut)
        plans.check_out(spark, branch, tmp_path, batch_df)
    assert SnapshotFolder(spark, tmp_path).latest is None

    first_result = collect_tuples(plans.check_out(spark, branch, tmp_path, batch_df))
    assert (
        collect_tuples(plans.check_out(spark, branch, tmp_path, batch_df))
        == first_result
    )
    assert (
        collect_tuples(
            plans.check_out(spark, tmp_path, tmp_path, batch_df.repartition(3))
        )
        == first_result
    )
    assert get_new_borrowers(spark, tmp_path) == [NEWCOMER]

    with pytest.raises(ConflictError, match="holds changes that the source lacks"):
        plans.check_out(spark, branch, tmp_path, requests(spark, PUNCTUAL))


def test_later_batch_skips_applied_messages_and_retries_rejected_ones(
    spark, branch, tmp_path
):
    live_dir = tmp_path / "live"
    archive_dir = tmp_path / "archive"
    plans.check_out(spark, branch, live_dir, requests(spark, NEWCOMER, SCHOOL))
    assert get_new_borrowers(spark, live_dir) == [NEWCOMER]

    plans.save_tables(spark, live_dir, archive_dir)
    plans.check_out(
        spark,
        archive_dir,
        archive_dir,
        requests(spark, NEWCOMER, SCHOOL, PUNCTUAL),
        as_of="2025-04-01",
    )
    assert get_new_borrowers(spark, archive_dir) == [PUNCTUAL, SCHOOL, NEWCOMER]


def test_blocked_request_is_accepted_on_later_date_but_not_on_rerun(
    spark, branch, tmp_path
):
    batch_df = requests(spark, SCHOOL)
    plans.check_out(spark, branch, tmp_path, batch_df)
    returns_df = make_feed_df(
        spark, "loan_returns", "return_id borrow_id actualreturndate", (1, 4, AS_OF)
    )
    plans.record_returns(spark, tmp_path, tmp_path, returns_df)
    assert collect_tuples(
        plans.check_out(spark, tmp_path, tmp_path, batch_df), "outcome"
    ) == [("blocked",)]
    assert collect_tuples(
        plans.check_out(spark, tmp_path, tmp_path, batch_df, as_of="2025-04-16"),
        "outcome",
    ) == [("lent",)]


def test_redelivered_return_does_not_create_duplicate_loan(spark, branch, tmp_path):
    columns = "return_id borrow_id actualreturndate"
    plans.record_returns(
        spark,
        branch,
        tmp_path,
        make_feed_df(spark, "loan_returns", columns, (1, 1, AS_OF)),
    )
    next_batch_df = make_feed_df(
        spark, "loan_returns", columns, (1, 1, AS_OF), (2, 2, AS_OF)
    )
    assert collect_tuples(
        plans.record_returns(spark, tmp_path, tmp_path, next_batch_df), "borrow_id"
    ) == [(2,)]
    assert get_new_borrowers(spark, tmp_path) == [PUNCTUAL]


@pytest.mark.parametrize(
    "job", [plans.bill_late_returns, audits.availability_reconciliation]
)
def test_repair_job_is_idempotent(spark, odd, tmp_path, job):
    first_result = to_multiset(collect_dicts(job(spark, odd, tmp_path)))
    assert first_result
    assert to_multiset(collect_dicts(job(spark, odd, tmp_path))) == first_result
    assert job(spark, tmp_path, tmp_path).isEmpty()


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (plans.add_reservations, ["desk_events"]),
        (plans.mark_copies_in, ["loan_returns"]),
        (plans.mark_copies_out, ["loan_requests"]),
        (plans.stamp_serials, []),
    ],
)
def test_update_job_is_idempotent(spark, odd, tmp_path, job, feeds):
    first_df = job(spark, odd, tmp_path / "once")
    second_df = job(
        spark,
        tmp_path / "once",
        tmp_path / "twice",
        *(odd / f"{feed}.parquet" for feed in feeds),
    )
    assert to_multiset(collect_dicts(second_df.drop("is_new"))) == to_multiset(
        collect_dicts(first_df.drop("is_new"))
    )


def test_revenue_refresh_moves_bill_to_updated_return_month(spark, branch, tmp_path):
    def refresh_revenue(return_id, return_date):
        returns_df = make_feed_df(
            spark,
            "loan_returns",
            "return_id borrow_id actualreturndate",
            (return_id, 5, at(return_date)),
        )
        return collect_tuples(
            plans.monthly_revenue_refresh(spark, branch, tmp_path, returns_df)
        )

    assert refresh_revenue(1, "2025-02-01") == [(2025, 2, 1, 34, 15, 49, True)]
    assert refresh_revenue(1, "2025-02-01") == [(2025, 2, 1, 34, 15, 49, True)]
    assert refresh_revenue(2, "2025-02-02") == [(2025, 2, 1, 34, 15, 49, False)]
    stored_df = SnapshotFolder(spark, tmp_path).latest.read("monthly_revenue")
    assert collect_tuples(stored_df, "month", "total_revenue") == [(2, 49)]


def test_revenue_refresh_matches_full_recompute_after_source_changes(
    spark, odd, tmp_path
):
    live_dir = tmp_path / "live"
    revenue_dir = tmp_path / "revenue"
    empty_returns_df = make_feed_df(spark, "loan_returns", "return_id")
    initial_df = plans.monthly_revenue_refresh(
        spark, odd, revenue_dir, empty_returns_df
    ).drop("changed")
    plans.record_payments(spark, odd, live_dir)
    plans.return_by_copy(spark, live_dir, live_dir, odd / "loan_returns.parquet")

    refreshed_df = plans.monthly_revenue_refresh(
        spark, live_dir, revenue_dir, empty_returns_df
    )
    recomputed_rows = to_multiset(
        collect_dicts(reports.monthly_revenue(spark, live_dir))
    )
    assert (
        to_multiset(collect_dicts(refreshed_df.drop("changed")))
        == recomputed_rows
        != to_multiset(collect_dicts(initial_df))
    )
    stored_df = SnapshotFolder(spark, revenue_dir).latest.read("monthly_revenue")
    assert (
        to_multiset(collect_dicts(stored_df.select(initial_df.columns)))
        == recomputed_rows
    )


def test_rerun_overwrites_notices_for_run_date_only(spark, branch, tmp_path):
    plans.member_notices(spark, branch, tmp_path, as_of="2025-03-16")
    plans.member_notices(spark, branch, tmp_path)
    plans.member_notices(spark, branch, tmp_path, days=1, fine_per_day=Decimal("1.00"))

    def read_notices(run_date):
        notices_df = SnapshotFolder(spark, tmp_path / run_date).latest.read("notices")
        return sorted(collect_tuples(notices_df, "member_id", "estimated_fine"))

    assert read_notices("2025-03-16") == [(TARDY, 5)]
    assert read_notices("2025-04-15") == [(SCHOOL, 12), (TARDY, 31)]


def test_saved_tables_round_trip(spark, odd, tmp_path):
    tables = read_export(odd)
    profile = sorted(collect_tuples(plans.save_tables(spark, odd, tmp_path)))
    saved_db = open_library(spark, tmp_path)
    expected = []
    for name, schema in TABLES.items():
        assert to_multiset(collect_dicts(saved_db.table(name).rows)) == to_multiset(
            tables[name]
        )
        assert all(
            path.startswith(saved_db.folder.path) for path in saved_db.table(name).paths
        )
        ids = [row[schema.key] for row in tables[name]]
        values = [value for row in tables[name] for value in row.values()]
        text_length = sum(len(value) for value in values if isinstance(value, str))
        expected.append(
            (name, len(ids), min(ids), max(ids), values.count(None), text_length)
        )
    assert profile == sorted(expected)

    assert sorted(collect_tuples(plans.save_tables(spark, odd, tmp_path))) == profile
    assert SnapshotFolder(spark, tmp_path).latest.version == 1


def test_all_reports_share_one_snapshot_and_as_of_time(spark, branch, tmp_path):
    manifest_df = plans.run_all_reports(spark, branch, tmp_path, as_of="2025-04-20")
    shapes = {
        name: (row_count, column_count)
        for name, row_count, column_count in collect_tuples(manifest_df)
    }
    assert len(shapes) == 36
    assert (shapes["overdue_loans"], shapes["due_soon"], shapes["unpaid_payments"]) == (
        (3, 7),
        (1, 6),
        (0, 7),
    )

    snapshot = SnapshotFolder(spark, tmp_path).latest
    assert snapshot.tables.keys() == shapes.keys()
    assert to_multiset(collect_dicts(snapshot.read("copy_inventory"))) == to_multiset(
        collect_dicts(reports.copy_inventory(spark, branch))
    )

    assert plans.run_all_reports(
        spark, branch, tmp_path, as_of="2025-04-20"
    ).sameSemantics(manifest_df)
    assert SnapshotFolder(spark, tmp_path).latest.version == 1


def replace_export(folder, **loan_5_overrides):
    """Overwrite the export, adding an unbilled late loan and a paid bill and applying any overrides to loan 5."""
    tables = build_branch_tables()
    tables["borrows"].append(tables["borrows"][4] | {"id": 6})
    tables["borrows"][4] |= loan_5_overrides
    tables["payments"] += make_rows(
        "paymentid borrowingid totalamount status", (2, 2, Decimal("10.00"), 1)
    )
    write_export(folder, tables)


@pytest.mark.parametrize(
    "job",
    [
        plans.bill_late_returns,
        plans.stamp_serials,
        audits.availability_reconciliation,
        plans.archive_settled_loans,
    ],
)
def test_repair_job_rejects_stale_target_after_export_is_replaced(spark, tmp_path, job):
    export = write_export(tmp_path / "export", build_branch_tables())
    job(spark, export, tmp_path / "target")
    replace_export(export)
    with pytest.raises(ConflictError, match="choose a new target"):
        job(spark, export, tmp_path / "target")


@pytest.mark.parametrize(
    ("job", "table", "sizes"),
    [
        (plans.save_tables, "borrows", [5, 6]),
        (plans.run_all_reports, "late_returns", [1, 2]),
        (plans.publish_loan_facts, "loan_facts", [5, 6]),
    ],
)
def test_copy_or_report_is_rebuilt_after_export_is_replaced(
    spark, tmp_path, job, table, sizes
):
    export = write_export(tmp_path / "export", build_branch_tables())
    job(spark, export, tmp_path / "target")
    replace_export(export)
    job(spark, export, tmp_path / "target")
    assert [
        SnapshotFolder(spark, tmp_path / "target").at(version).read(table).count()
        for version in (1, 2)
    ] == sizes


def test_snapshot_read_raises_conflict_after_export_is_replaced(spark, tmp_path):
    export = write_export(tmp_path / "export", build_branch_tables())
    plans.check_out(spark, export, tmp_path / "live", requests(spark, NEWCOMER))
    replace_export(export)
    with pytest.raises(ConflictError, match="files that have changed"):
        open_library(spark, tmp_path / "live").table("borrows")


def test_return_rejected_for_closed_loan_can_be_resubmitted(spark, branch, tmp_path):
    returns_df = make_feed_df(
        spark, "loan_returns", "return_id borrow_id actualreturndate", (1, 5, AS_OF)
    )
    assert plans.record_returns(
        spark, branch, tmp_path, returns_df, only_open=True
    ).isEmpty()
    assert collect_tuples(
        plans.record_returns(spark, tmp_path, tmp_path, returns_df), "borrow_id"
    ) == [(5,)]


def test_revenue_refresh_retains_earlier_batches_until_source_updates_return_date(
    spark, tmp_path
):
    export = write_export(tmp_path / "export", build_branch_tables())

    def refresh_revenue(*return_rows):
        returns_df = make_feed_df(
            spark, "loan_returns", "return_id borrow_id actualreturndate", *return_rows
        )
        plans.monthly_revenue_refresh(spark, export, tmp_path / "revenue", returns_df)
        stored_df = SnapshotFolder(spark, tmp_path / "revenue").latest.read(
            "monthly_revenue"
        )
        return dict(collect_tuples(stored_df, "month", "total_revenue"))

    assert refresh_revenue((1, 5, at("2025-04-01"))) == {4: 49}
    assert refresh_revenue((2, 2, at("2025-05-01"))) == {4: 49}
    replace_export(export)
    assert refresh_revenue() == {4: 49, 5: 10}
    replace_export(export, actualreturndate=at("2025-03-01"))
    assert refresh_revenue() == {3: 49, 5: 10}


def test_archive_accumulates_across_runs_and_ids_are_not_reused(
    spark, branch, tmp_path
):
    def archive_and_get_totals(source, cutoff):
        totals_df = plans.archive_settled_loans(spark, source, tmp_path, cutoff).filter(
            "store = 'archive'"
        )
        return sorted(collect_tuples(totals_df, "table_name", "row_count", "id_sum"))

    assert archive_and_get_totals(branch, "2025-01-18 09:00") == [
        ("borrows", 0, 0),
        ("payments", 0, 0),
    ]
    for _ in range(2):
        assert archive_and_get_totals(tmp_path, "2025-02-01") == [
            ("borrows", 1, 5),
            ("payments", 1, 1),
        ]
    assert collect_tuples(
        plans.check_out(spark, tmp_path, tmp_path, requests(spark, NEWCOMER)),
        "borrow_id",
    ) == [(6,)]


def test_publish_loan_facts_partitions_by_month_and_rejects_duplicate_loans(
    spark, branch, tmp_path
):
    plans.publish_loan_facts(spark, branch, tmp_path / "facts")
    assert sorted(folder.name[-10:-3] for folder in tmp_path.rglob("loan_month=*")) == [
        "2025-01",
        "2025-03",
        "2025-04",
    ]
    export_with_duplicates = write_export(
        tmp_path / "export",
        build_branch_tables(members=2 * build_branch_tables()["members"]),
    )
    with pytest.raises(ValueError, match="each loan once"):
        plans.publish_loan_facts(spark, export_with_duplicates, tmp_path / "facts")
    assert SnapshotFolder(spark, tmp_path / "facts").latest.version == 1


def test_job_with_target_defaults_to_current_time(spark, branch, tmp_path, monkeypatch):
    monkeypatch.setattr(defaults, "present", lambda: at("2031-01-01"))
    plans.return_by_copy(
        spark,
        branch,
        tmp_path,
        make_feed_df(spark, "loan_returns", "return_id copy_id", (1, 30)),
    )
    assert collect_tuples(
        open_library(spark, tmp_path).borrows.filter("id = 3"), "actualreturndate"
    ) == [(at("2031-01-01"),)]
