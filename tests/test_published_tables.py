"""Tests that the tables published by the batch jobs match a row-by-row reference implementation."""

import re
from datetime import datetime

import pytest

from lendlake import SnapshotFolder, open_library, plans
from lendlake.defaults import AS_OF
from tests.support.clerk import ReferenceLibrary, deduplicate_messages
from tests.support.spark import collect_dicts, collect_tuples
from tests.support.tables import read_export


@pytest.fixture(scope="module")
def tables(odd):
    return read_export(odd)


@pytest.fixture
def clerk(tables):
    return ReferenceLibrary(tables)


def rejects(spark, target, key_column):
    rejected_rows = collect_tuples(
        SnapshotFolder(spark, target).latest.read("rejects"), key_column, "reason"
    )
    assert len(dict(rejected_rows)) == len(rejected_rows)
    return dict(rejected_rows)


def reserve_sequentially(reference, events):
    rejected = {}
    for event in deduplicate_messages(events):
        if event["kind"] != "reserve":
            continue
        is_id_available = event["reserve_id"] is not None and not reference.knows(
            reserves=event["reserve_id"]
        )
        if is_id_available and reference.knows(
            books=event["book_id"], members=event["member_id"]
        ):
            reference.reserve(event["reserve_id"], event)
        else:
            rejected[event["event_id"]] = event
    return rejected


def get_rejection_reasons(reference, requests):
    reasons = {}
    for request in requests:
        is_employee_valid = request["employee_id"] is None or reference.knows(
            librarians=request["employee_id"]
        )
        if reference.overdue_loans(request["member_id"], AS_OF):
            reasons[request["request_id"]] = "blocked"
        elif not (
            is_employee_valid
            and reference.knows(
                members=request["member_id"], bookcopies=request["copy_id"]
            )
        ):
            reasons[request["request_id"]] = "invalid"
    return reasons


def lend_sequentially(reference, requests, rejected):
    loan_columns = (
        "member_id",
        "copy_id",
        "employee_id",
        "borrowdate",
        "expectedreturndate",
    )
    for request in deduplicate_messages(requests):
        if request["request_id"] not in rejected:
            reference.lend(*(request[name] for name in loan_columns))


def scanned(reference, returns):
    scans = [
        row
        for row in returns
        if row["actualreturndate"] and reference.knows(borrows=row["borrow_id"])
    ]
    scans.sort(key=lambda row: row["actualreturndate"], reverse=True)
    return {row["borrow_id"]: row["actualreturndate"] for row in scans}


def filter_return_slips(tables, non_null_columns, null_columns):
    rows = deduplicate_messages(tables["loan_returns"])
    return [
        row
        for row in rows
        if None not in map(row.get, non_null_columns)
        and set(map(row.get, null_columns)) == {None}
    ]


def parse_slip_time(text):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d:\d\d)?", text)
            else None
        )
    except ValueError:
        return None


def test_add_reservations(spark, odd, tables, clerk, tmp_path):
    plans.add_reservations(spark, odd, tmp_path)
    rejected = reserve_sequentially(clerk, tables["desk_events"])
    clerk.assert_agrees_with(open_library(spark, tmp_path))
    reasons = rejects(spark, tmp_path, "event_id")
    assert reasons.keys() == rejected.keys()
    assert set(reasons.values()) == {
        "no_id",
        "id_taken",
        "id_repeated",
        "unknown_book",
        "unknown_member",
    }


def test_check_out(spark, odd, tables, clerk, tmp_path):
    plans.check_out(spark, odd, tmp_path)
    rejected = get_rejection_reasons(clerk, tables["loan_requests"])
    lend_sequentially(clerk, tables["loan_requests"], rejected)
    clerk.assert_agrees_with(open_library(spark, tmp_path))
    assert rejects(spark, tmp_path, "request_id") == rejected


def test_check_out_all_or_nothing(spark, odd, tables, clerk, tmp_path):
    plans.check_out_all_or_nothing(spark, odd, tmp_path)
    requests = tables["loan_requests"]
    request_errors = get_rejection_reasons(clerk, requests)
    failed_batch_ids = {
        request["batch_id"]
        for request in requests
        if request["request_id"] in request_errors
    }
    rejected = {
        row["request_id"]: "batch_failed"
        for row in requests
        if row["batch_id"] in failed_batch_ids
    } | request_errors
    lend_sequentially(clerk, requests, rejected)
    assert len(clerk.loans) > len(tables["borrows"])
    clerk.assert_agrees_with(open_library(spark, tmp_path))
    assert rejects(spark, tmp_path, "request_id") == rejected


@pytest.mark.parametrize("only_open", [False, True])
def test_record_returns(spark, odd, tables, clerk, tmp_path, only_open):
    plans.record_returns(spark, odd, tmp_path, only_open=only_open)
    return_dates = scanned(clerk, tables["loan_returns"])
    return_dates = {
        loan_id: date
        for loan_id, date in return_dates.items()
        if not (only_open and clerk.loans[loan_id]["actualreturndate"])
    }
    clerk.take_back(return_dates, AS_OF)
    clerk.assert_agrees_with(open_library(spark, tmp_path))
    rejected_rows = [
        row
        for row in tables["loan_returns"]
        if row["borrow_id"] not in return_dates or not row["actualreturndate"]
    ]
    assert rejects(spark, tmp_path, "return_id").keys() == {
        row["return_id"] for row in rejected_rows
    }


def test_return_by_copy(spark, odd, tables, clerk, tmp_path):
    plans.return_by_copy(spark, odd, tmp_path)
    return_slips = filter_return_slips(tables, ["copy_id"], ["borrow_id", "member_id"])
    copy_ids = {slip["copy_id"] for slip in return_slips} & clerk.copies.keys()
    clerk.take_back(
        {
            loan["id"]: AS_OF
            for loan in clerk.loans.values()
            if loan["copy_id"] in copy_ids
        },
        AS_OF,
    )
    clerk.assert_agrees_with(open_library(spark, tmp_path))
    rejected = {
        slip["return_id"]: "unknown_copy"
        for slip in return_slips
        if slip["copy_id"] not in copy_ids
    }
    assert rejects(spark, tmp_path, "return_id") == rejected


def test_return_by_book(spark, odd, tables, clerk, tmp_path):
    report_df = plans.return_by_book(spark, odd, tmp_path)
    assert {"refused", "lent_on"} <= {
        row["outcome"] for row in collect_dicts(report_df)
    }
    initial_state = ReferenceLibrary(tables)
    for book_id in {
        slip["book_id"]
        for slip in filter_return_slips(tables, ["book_id"], ["borrow_id", "copy_id"])
    }:
        copy_ids = {
            copy["id"]
            for copy in initial_state.copies.values()
            if copy["book_id"] == book_id
        }
        loans = [
            loan for loan in initial_state.loans.values() if loan["copy_id"] in copy_ids
        ]
        reserver_id = next(iter(initial_state.queue(book_id)), None)
        if loans and all(
            loan in loans for loan in initial_state.overdue_loans(reserver_id, AS_OF)
        ):
            first_copy_id, *_ = clerk.close({loan["id"]: AS_OF for loan in loans})
            if reserver_id is not None:
                clerk.hand_over(first_copy_id, reserver_id, AS_OF)
    clerk.assert_agrees_with(open_library(spark, tmp_path))


def test_return_by_member_and_copy(spark, odd, tables, clerk, tmp_path):
    plans.return_by_member_and_copy(spark, odd, tmp_path)
    return_dates, rejected = {}, {}
    for slip in filter_return_slips(tables, ["member_id", "copy_id"], ["borrow_id"]):
        join_key, returned_at = (slip["member_id"], slip["copy_id"]), parse_slip_time(
            slip["slipdate"] or ""
        )
        loan_ids = [
            loan["id"]
            for loan in clerk.loans.values()
            if (loan["member_id"], loan["copy_id"]) == join_key
        ]
        if returned_at and loan_ids:
            return_dates |= {
                loan_id: min(returned_at, return_dates.get(loan_id, returned_at))
                for loan_id in loan_ids
            }
        else:
            rejected[slip["return_id"]] = (
                "no_matching_loan" if returned_at else "unreadable_date"
            )
    clerk.take_back(return_dates, AS_OF)
    clerk.assert_agrees_with(open_library(spark, tmp_path))
    assert rejects(spark, tmp_path, "return_id") == rejected


def test_record_payments(spark, odd, tables, clerk, tmp_path):
    report_df = plans.record_payments(spark, odd, tmp_path)
    expected_outcomes = []
    for receipt in deduplicate_messages(tables["payment_receipts"]):
        bill = clerk.bills.get(receipt["paymentid"])
        if bill is None:
            outcome = "unknown_bill"
        elif clerk.before["payments"][bill["paymentid"]]["status"] == 1:
            outcome = "already_paid"
        elif receipt["amount"] is None or receipt["amount"] != bill["totalamount"]:
            outcome = "wrong_amount"
        else:
            outcome = "already_paid" if bill["status"] == 1 else "paid"
            bill["status"] = 1
        expected_outcomes.append((receipt["receipt_id"], outcome))
    assert (
        sorted(collect_tuples(report_df, "receipt_id", "outcome")) == expected_outcomes
    )
    assert len({outcome for _, outcome in expected_outcomes}) == 4
    clerk.assert_agrees_with(open_library(spark, tmp_path))


def test_daily_close_runs_each_stage_on_previous_stage_output(
    spark, odd, tables, clerk, tmp_path
):
    summary = {
        (stage, outcome): count
        for stage, outcome, count in collect_tuples(
            plans.daily_close(spark, odd, tmp_path)
        )
    }

    reserve_sequentially(clerk, tables["desk_events"])
    assert summary["reservations", "applied"] == len(clerk.reserves) - len(
        tables["reserves"]
    )
    clerk.take_back(scanned(clerk, tables["loan_returns"]), AS_OF)
    assert summary["handovers", "applied"] == len(clerk.loans) - len(tables["borrows"])
    assert summary["late_bills", "applied"] == len(clerk.bills) - len(
        tables["payments"]
    )
    rejected = get_rejection_reasons(clerk, tables["loan_requests"])
    lend_sequentially(clerk, tables["loan_requests"], rejected)
    assert summary["checkouts", "blocked"] + summary["checkouts", "invalid"] == len(
        rejected
    )
    clerk.assert_agrees_with(open_library(spark, tmp_path))

    plans.daily_close(spark, odd, tmp_path)
    assert SnapshotFolder(spark, tmp_path).latest.version == 1
