"""Tests for common lending scenarios on the branch dataset, with hand-computed expected results."""

from decimal import Decimal

import pytest

from lendlake import (
    OverdueMemberError,
    SnapshotFolder,
    audits,
    open_library,
    plans,
    reports,
)
from lendlake.defaults import AS_OF
from tests.support.branch import (
    ASSISTANT,
    NEWCOMER,
    PUNCTUAL,
    SCHOOL,
    SENIOR,
    TARDY,
    build_branch_tables,
)
from tests.support.spark import make_feed_df, collect_tuples
from tests.support.tables import at, make_rows, write_export

IN_TWO_WEEKS = at("2025-04-29 12:00")


def make_loan_request(spark, member_id, copy_id):
    columns = "request_id batch_id member_id copy_id employee_id borrowdate expectedreturndate serialnumber"
    return make_feed_df(
        spark,
        "loan_requests",
        columns,
        (1, 1, member_id, copy_id, ASSISTANT, AS_OF, IN_TWO_WEEKS, "typo"),
    )


def make_return_scans(spark, *loan_ids, returned_at=AS_OF):
    rows = [(loan_id, loan_id, returned_at) for loan_id in loan_ids]
    return make_feed_df(
        spark, "loan_returns", "return_id borrow_id actualreturndate", *rows
    )


def get_copy_availability(db):
    return dict(collect_tuples(db.bookcopies, "id", "availability"))


def test_overdue_member_cannot_borrow(spark, branch, tmp_path):
    with pytest.raises(OverdueMemberError) as exc_info:
        plans.check_out(
            spark, branch, tmp_path, make_loan_request(spark, TARDY, 77), strict=True
        )
    assert (exc_info.value.code, exc_info.value.member_id) == (50002, TARDY)
    assert SnapshotFolder(spark, tmp_path).latest is None


def test_checkout_marks_copy_unavailable_and_uses_its_serial_number(
    spark, branch, tmp_path
):
    plans.check_out(
        spark, branch, tmp_path, make_loan_request(spark, NEWCOMER, 77), strict=True
    )
    db = open_library(spark, tmp_path)
    assert collect_tuples(db.borrows.filter("id > 5")) == [
        (6, NEWCOMER, 77, ASSISTANT, AS_OF, IN_TWO_WEEKS, None, "SN-77")
    ]
    assert get_copy_availability(db)[77] == 0


def test_on_time_return_only_updates_return_date_and_availability(
    spark, branch, tmp_path
):
    plans.record_returns(spark, branch, tmp_path, make_return_scans(spark, 2))
    assert sorted(
        collect_tuples(audits.table_changes(spark, tmp_path, before=branch))
    ) == [
        ("bookcopies", 11, "updated", "availability"),
        ("borrows", 2, "updated", "actualreturndate"),
    ]


def test_return_by_book_lends_copy_to_reserving_member(spark, branch, tmp_path):
    event = (1, AS_OF, "reserve", NEWCOMER, 117, 15)
    events_df = make_feed_df(
        spark, "desk_events", "event_id ts kind member_id book_id reserve_id", event
    )
    plans.add_reservations(spark, branch, tmp_path, events_df)
    returns_df = make_feed_df(spark, "loan_returns", "return_id book_id", (1, 117))
    report_df = plans.return_by_book(spark, tmp_path, tmp_path, returns_df)

    db = open_library(spark, tmp_path)
    assert collect_tuples(report_df) == [(117, 1, NEWCOMER, "lent_on", 30)]
    assert collect_tuples(db.borrows.filter("id > 5")) == [
        (6, NEWCOMER, 30, SENIOR, AS_OF, IN_TWO_WEEKS, None, "SN-30")
    ]
    assert sorted(collect_tuples(audits.table_changes(spark, tmp_path))) == [
        ("borrows", 3, "updated", "actualreturndate"),
        ("borrows", 6, "inserted", None),
        ("reserves", 15, "deleted", None),
    ]


def test_late_return_is_billed_and_fine_counts_as_revenue_once_paid(
    spark, branch, tmp_path
):
    returns_df = make_feed_df(
        spark,
        "loan_returns",
        "return_id member_id copy_id slipdate",
        (1, SCHOOL, 10, "2025-04-10"),
    )
    plans.return_by_member_and_copy(spark, branch, tmp_path, returns_df)
    db = open_library(spark, tmp_path)
    assert collect_tuples(db.payments.filter("paymentid > 1")) == [
        (2, 4, SENIOR, 42, 35, 77, "Late return", 0)
    ]
    assert get_copy_availability(db)[10] == 1

    receipts_df = make_feed_df(
        spark,
        "payment_receipts",
        "receipt_id paymentid amount",
        (1, 2, Decimal("77.00")),
    )
    plans.record_payments(spark, tmp_path, tmp_path, receipts_df)
    assert collect_tuples(reports.fine_revenue(spark, tmp_path)) == [(15 + 35,)]


def test_reservations_are_not_fulfilled_without_a_librarian(spark, tmp_path):
    source_without_librarians = write_export(
        tmp_path, build_branch_tables(librarians=[])
    )
    assert (
        collect_tuples(
            plans.fulfil_reservations(
                spark, source_without_librarians, make_return_scans(spark, 1)
            )
        )
        == []
    )


class TestOverdueMemberFirstInQueue:
    @pytest.fixture
    def source(self, tmp_path_factory):
        reservations = make_rows(
            "id book_id member_id reservationdate",
            (9, 105, SCHOOL, None),
            (1, 105, PUNCTUAL, AS_OF),
        )
        return write_export(
            tmp_path_factory.mktemp("source"),
            build_branch_tables(reserves=reservations),
        )

    def test_is_skipped(self, spark, source):
        loans_df = plans.fulfil_reservations(
            spark, source, make_return_scans(spark, 1), loan_days=7
        )
        assert collect_tuples(
            loans_df, "copy_id", "member_id", "expectedreturndate"
        ) == [(20, PUNCTUAL, at("2025-04-22 12:00"))]

    def test_aborts_all_or_nothing_batch(self, spark, source, tmp_path):
        with pytest.raises(OverdueMemberError):
            plans.record_returns_all_or_nothing(
                spark, source, tmp_path, make_return_scans(spark, 1, 2), strict=True
            )
        assert SnapshotFolder(spark, tmp_path).latest is None
        conflicts_df = SnapshotFolder(spark, tmp_path / "conflicts").latest.read(
            "conflicts"
        )
        assert collect_tuples(conflicts_df) == [(20, 105, SCHOOL, 1, 50002)]

    @pytest.mark.parametrize(
        ("job", "members"),
        [
            (plans.return_by_copy, (None, None)),
            (plans.return_by_member_and_copy, (TARDY, SCHOOL)),
        ],
    )
    def test_blocks_strict_returns_unless_overdue_book_is_also_returned(
        self, spark, source, tmp_path, job, members
    ):
        columns = "return_id member_id copy_id slipdate"
        return_rows = [
            (copy_id, member_id, copy_id, "2025-04-10")
            for member_id, copy_id in zip(members, (20, 10), strict=True)
        ]
        with pytest.raises(OverdueMemberError) as exc_info:
            job(
                spark,
                source,
                tmp_path,
                make_feed_df(spark, "loan_returns", columns, return_rows[0]),
                strict=True,
            )
        assert (
            exc_info.value.member_id == SCHOOL
            and SnapshotFolder(spark, tmp_path).latest is None
        )

        job(
            spark,
            source,
            tmp_path,
            make_feed_df(spark, "loan_returns", columns, *return_rows),
            strict=True,
        )
        assert collect_tuples(
            open_library(spark, tmp_path).borrows.filter("id > 5"),
            "member_id",
            "copy_id",
        ) == [(SCHOOL, 20)]

    def test_gets_loan_if_overdue_book_is_returned_in_same_batch(
        self, spark, source, tmp_path
    ):
        assert (
            collect_tuples(
                plans.record_returns_all_or_nothing(
                    spark, source, tmp_path, make_return_scans(spark, 1, 4)
                )
            )
            == []
        )
        db = open_library(spark, tmp_path)
        assert collect_tuples(db.borrows.filter("id > 5"), "member_id", "copy_id") == [
            (SCHOOL, 20)
        ]
        assert collect_tuples(db.reserves, "member_id") == [(PUNCTUAL,)]
        assert sorted(collect_tuples(db.payments, "borrowingid", "fineamount")) == [
            (1, 155),
            (4, 60),
            (5, 15),
        ]
        assert get_copy_availability(db) == {10: 1, 11: 0, 20: 0, 30: 0, 77: 1}
