"""Tests against hand-computed results, covering nulls and boundary values by overriding sample branch tables."""

from datetime import date
from decimal import Decimal

import pytest

from lendlake.catalog import JOBS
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
from tests.support.spark import collect_tuples
from tests.support.tables import at, make_rows, write_export

LOAN_PERIOD_COLUMNS = "id copy_id borrowdate actualreturndate"
LOAN_DUE_COLUMNS = "id member_id copy_id expectedreturndate actualreturndate"
QUEUED_RESERVATIONS = make_rows(
    "id book_id member_id reservationdate",
    (1, 105, PUNCTUAL, at("2025-04-01")),
    (2, 105, NEWCOMER, None),
    (3, 105, NEWCOMER, at("2025-04-05")),
    (4, 120, NEWCOMER, at("2025-04-05")),
    (5, 105, None, None),
)


def april(day: int, time: str = "00:00"):
    return at(f"2025-04-{day:02} {time}")


def bills(columns: str, *values: tuple) -> list[dict]:
    """Build payment rows with sequential IDs starting at 1, converting non-null amounts to Decimal."""
    rows = make_rows(
        f"paymentid {columns}",
        *((payment_id, *row) for payment_id, row in enumerate(values, 1)),
    )
    return [
        {
            name: Decimal(value) if "amount" in name and value is not None else value
            for name, value in row.items()
        }
        for row in rows
    ]


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a job with table overrides and collects selected columns, sorted nulls last."""

    def run_job(job_name: str, columns: str, **overrides) -> list[tuple]:
        rows = collect_tuples(
            JOBS[job_name](
                spark, write_export(tmp_path, build_branch_tables(**overrides))
            ),
            *columns.split(),
        )
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_job


def test_category_label_mismatches(ask):
    labels = [
        (1, "COMEDY "),
        (1, "Drama"),
        (1, None),
        (None, "Drama"),
        (99, "Drama"),
        (None, None),
    ]
    books = make_rows(
        "id category_id category",
        *((book_id, *label) for book_id, label in enumerate(labels)),
    )
    expected = [
        (1, "different"),
        (2, "no_label"),
        (3, "no_category_name"),
        (4, "no_category_name"),
    ]
    assert ask("category_label_mismatches", "book_id fault", books=books) == expected


def test_desk_feed_health_matches_stream_circulation_invalid_count(ask):
    on_time = (1, april(16), "return", None, 77)
    late = (2, april(15, "23:59"), "return", None, 77)
    invalid = [
        (3, None, "return", None, 77),
        (4, april(16), "Return", None, 77),
        (5, april(16), "checkout", 9, 77),
    ]
    messages = [
        (*event, april(16, "01:00")) for event in (on_time, on_time, late, *invalid)
    ]
    events = make_rows("event_id ts kind member_id copy_id received_ts", *messages)
    counts = ask(
        "desk_feed_health",
        "events redeliveries unusable undated unknown_kind late",
        desk_events=events,
    )
    assert counts == [(5, 1, 3, 1, 1, 1)]
    assert (
        ask("stream_circulation", "outcome", desk_events=events).count(("invalid",))
        == 3
    )


def test_duplicate_bills(ask):
    payments = bills(
        "borrowingid totalamount",
        (5, None),
        (5, 7),
        (5, None),
        (4, 7),
        (None, 7),
        (None, 7),
        (5, None),
    )
    assert ask(
        "duplicate_bills", "paymentid original_paymentid", payments=payments
    ) == [(3, 1), (7, 1)]


def test_serial_number_conflicts(ask):
    copies = make_rows(
        "id serialnumber", *enumerate(["a1", "A1 ", " a1", None, None, " ", ""])
    )
    assert ask(
        "serial_number_conflicts", "copy_id first_copy_id copies", bookcopies=copies
    ) == [(0, 0, 2), (1, 0, 2)]


def test_overdue_rule_breaches(ask):
    later_loans = [
        (2, TARDY, april(3)),
        (3, TARDY, april(4)),
        (4, TARDY, april(5)),
        (5, None, april(4)),
    ]
    loans = make_rows("id member_id borrowdate", (1, TARDY, april(1)), *later_loans)
    loans[0] |= {"expectedreturndate": april(3), "actualreturndate": april(5)}
    assert ask("overdue_rule_breaches", "borrow_id overdue_loans", borrows=loans) == [
        (3, 1)
    ]


def test_overlapping_loans_copy_utilisation_and_stockouts(ask):
    periods = [
        (1, 20, april(1), april(4)),
        (2, 20, april(3), april(5)),
        (3, 20, april(5), None),
        (4, 20, None, None),
    ]
    loans = make_rows(
        LOAN_PERIOD_COLUMNS,
        *periods,
        (5, 10, at("2024-10-01"), at("2024-10-16")),
        (6, 10, april(2), april(1)),
    )
    overlaps = ask(
        "overlapping_loans",
        "first_borrow_id second_borrow_id overlap_start overlap_end",
        borrows=loans,
    )
    assert overlaps == [(1, 2, april(3), april(4))]
    expected_days_on_loan = [(10, 0.5), (11, 0), (20, 14.5), (30, 0), (77, 0)]
    assert (
        ask("copy_utilisation", "copy_id days_on_loan", borrows=loans)
        == expected_days_on_loan
    )
    stockouts = ask(
        "book_stockouts", "book_id copies peak_loans days_out_of_stock", borrows=loans
    )
    assert stockouts == [(101, 3, 1, 0), (105, 1, 2, 14.5), (117, 1, 0, 0)]


def test_fine_policy_scenarios(ask):
    return_dates = [april(1, "09:00"), april(4), april(13), None]
    loans = make_rows(
        LOAN_DUE_COLUMNS,
        *(
            (loan_id, None, None, april(1), returned_at)
            for loan_id, returned_at in enumerate(return_dates)
        ),
    )
    assert ask(
        "fine_policy_scenarios",
        "fine_per_day grace_days cap fined_loans total_fines",
        borrows=loans,
    ) == [
        (2.5, 0, None, 2, 37.5),
        (2.5, 3, 25, 1, 22.5),
        (5, 0, 50, 2, 65),
        (5, 0, None, 2, 75),
        (5, 1, None, 2, 65),
        (5, 3, None, 1, 45),
    ]


def test_member_retention(ask):
    checkouts = [
        (TARDY, at("2025-03-31 23:59")),
        (TARDY, april(1)),
        (SCHOOL, at("2025-03-01")),
        (SCHOOL, None),
    ]
    loans = make_rows(
        "id member_id borrowdate",
        *((loan_id, *row) for loan_id, row in enumerate(checkouts)),
        (9, 9, AS_OF),
    )
    retention = ask(
        "member_retention",
        "cohort_month months_later active_members retention",
        borrows=loans,
    )
    assert retention == [(date(2025, 3, 1), 0, 2, 1.0), (date(2025, 3, 1), 1, 1, 0.5)]


def test_borrowing_revenue(ask):
    payments = bills("amount status", (10, 1), (None, 1), (5, None), (-2, 1), (7, 0))
    assert ask("borrowing_revenue", "total_borrowing_revenue", payments=payments) == [
        (8,)
    ]


def test_late_returns_and_late_return_patterns(ask):
    due_at = april(1, "23:58")
    return_dates = [april(1, "23:58"), april(1, "23:59"), april(2, "00:01"), None]
    loans = make_rows(
        LOAN_DUE_COLUMNS,
        *(
            (loan_id, TARDY, 77, due_at, returned_at)
            for loan_id, returned_at in enumerate(return_dates)
        ),
    )
    loans += make_rows(LOAN_DUE_COLUMNS, (9, TARDY, None, due_at, AS_OF))
    assert ask("late_returns", "title days_late", borrows=loans) == [
        ("River Kingdoms", 0),
        ("River Kingdoms", 1),
    ]
    patterns = ask(
        "late_return_patterns",
        "grain category_id returned_loans late_loans avg_days_late",
        borrows=loans,
    )
    grains = [("all", None), ("both", 2), ("category", 2), ("membership", None)]
    assert patterns == [(*grain, 3, 2, 0.5) for grain in grains]


def test_overdue_brief_and_members_without_loans(ask):
    member_due_dates = [
        (TARDY, AS_OF),
        (TARDY, april(15, "11:59")),
        (SCHOOL, None),
        (None, april(1)),
    ]
    loans = make_rows(
        LOAN_DUE_COLUMNS,
        *(
            (loan_id, member_id, 20, due_at, None)
            for loan_id, (member_id, due_at) in enumerate(member_due_dates)
        ),
    )
    assert ask("overdue_brief", "title fullname days_overdue", borrows=loans) == [
        ("Gears and Levers", "Tam Oddle", 0)
    ]
    assert ask("members_without_loans", "id", borrows=loans) == [
        (PUNCTUAL,),
        (NEWCOMER,),
    ]


def test_overdue_recovery_curve(ask):
    due_and_return_dates = [
        (april(1), april(2)),
        (april(14), None),
        (april(1), april(4)),
        (april(12), april(20)),
        (april(1), april(1)),
    ]
    loans = make_rows(
        LOAN_DUE_COLUMNS,
        *(
            (loan_id, None, None, *dates)
            for loan_id, dates in enumerate(due_and_return_dates)
        ),
    )
    curve = ask(
        "overdue_recovery_curve",
        "membership days_overdue at_risk returned still_out share_out",
        borrows=loans,
    )
    assert curve == [(None, 1, 4, 1, 1, 0.75), (None, 3, 2, 1, 1, 0.375)]


def test_reservation_with_null_date_is_first_in_queue(ask):
    positions = ask(
        "reservation_positions",
        "reserve_id reservations queue_position queue_length",
        reserves=QUEUED_RESERVATIONS,
    )
    assert positions == [(1, 1, 2, 2), (2, 2, 1, 2), (4, 1, 1, 1)]
    wait_times = ask(
        "reservation_wait_schedule",
        "book_id member_id wait_days",
        reserves=QUEUED_RESERVATIONS,
    )
    assert wait_times == [
        (105, PUNCTUAL, 14),
        (105, NEWCOMER, 0),
        (120, NEWCOMER, None),
    ]
    loan_returns = make_rows("return_id borrow_id actualreturndate", (1, 1, AS_OF))
    assert ask(
        "remove_served_reservations",
        "id",
        reserves=QUEUED_RESERVATIONS,
        loan_returns=loan_returns,
    ) == [(1,), (4,), (5,)]


def test_integrity_audit(ask):
    reserves = make_rows(
        "id book_id member_id", (1, 105, None), (1, 9, TARDY), (None, 9, TARDY)
    )
    checks = ask(
        "integrity_audit", "column_name check_name violations", reserves=reserves
    )
    expected_failures = [
        ("book_id", "reference", 2),
        ("id", "not_null", 1),
        ("id", "unique", 1),
        ("member_id", "not_null", 1),
    ]
    assert (
        len(checks) == 34
        and [check for check in checks if check[2]] == expected_failures
    )


def test_linked_member_accounts(ask):
    members = make_rows(
        "id fullname email address_id",
        (1, "Ann", "a@example.org", None),
        (2, "Bo", "A@example.org ", 1),
        (TARDY, "bo", " ", 1),
        (3, "Ann", " ", None),
    )
    groups = ask(
        "linked_member_accounts",
        "member_id group_id group_size group_overdue_loans",
        members=members,
    )
    assert groups == [(1, 1, 3, 1), (2, 1, 3, 1), (3, 3, 1, 0), (TARDY, 1, 3, 1)]


def test_payment_reconciliation(ask):
    # Expected charge: 3 loan days at 2.00 + 1 late day at 5.00 = 11.00.
    loans = make_rows(
        LOAN_PERIOD_COLUMNS,
        *(
            (loan_id, 77, april(1) if loan_id < 4 else None, april(4))
            for loan_id in range(1, 5)
        ),
    )
    loans = [loan | {"expectedreturndate": april(3)} for loan in loans]
    payments = bills("borrowingid totalamount", (1, 12), (1, -1), (2, None), (4, 5))
    findings = ask(
        "payment_reconciliation",
        "borrow_id difference finding",
        borrows=loans,
        payments=payments,
    )
    assert findings == [(2, -11, "under"), (3, -11, "unbilled"), (4, None, "unpriced")]


def test_acquisition_demand_and_popular_books(ask):
    checkouts = [
        (10, at("2024-10-15 12:00")),
        (11, at("2024-10-15 11:59")),
        (20, None),
        (None, AS_OF),
    ]
    loans = make_rows(
        "id copy_id borrowdate",
        *((loan_id, *row) for loan_id, row in enumerate(checkouts)),
    )
    columns = "book_id copies available_copies total_loans recent_loans waiting_members waiting_per_copy"
    assert ask(
        "acquisition_demand", columns, borrows=loans, reserves=QUEUED_RESERVATIONS
    ) == [
        (101, 3, 1, 2, 1, 0, 0),
        (105, 1, 0, 1, 0, 2, 2),
        (117, 1, 0, 0, 0, 0, 0),
        (120, 0, 0, 0, 0, 1, None),
    ]
    popular_books = ask(
        "approx_popular_books", "book_id estimated_loans total_loans", borrows=loans
    )
    assert popular_books == [(101, 2, 3), (105, 1, 3)]


def test_books_borrowed_together(ask):
    members_by_copy = {
        10: [1, 2, None],
        11: [2, 3, 4],
        20: [1, 2, 3, None],
        30: [1, 2, 2, None],
    }
    checkouts = [
        (member_id, copy_id)
        for copy_id, member_ids in members_by_copy.items()
        for member_id in member_ids
    ]
    loans = make_rows(
        "id member_id copy_id",
        *((loan_id, *row) for loan_id, row in enumerate(checkouts)),
    )
    pairs = ask(
        "books_borrowed_together",
        "first_book_id second_book_id common_readers similarity",
        borrows=loans,
    )
    assert pairs == [(101, 105, 3, 0.75)]


def test_daily_loan_balance(ask):
    loans = make_rows(
        "id borrowdate expectedreturndate actualreturndate",
        (1, april(12), april(13, "23:00"), april(15)),
        (2, april(14), None, None),
        (3, april(1), april(2), at("2025-03-01")),
    )
    balances = ask(
        "daily_loan_balance",
        "calendar_day started returned open_loans overdue_loans",
        borrows=loans,
    )
    assert [row[1:] for row in balances] == [
        (1, 0, 1, 0),
        (0, 0, 1, 1),
        (1, 0, 2, 1),
        (0, 1, 1, 0),
    ]


def test_librarian_activity(ask):
    payments = bills(
        "employeeid totalamount status",
        (SENIOR, 4, 1),
        (SENIOR, 2, 0),
        (SENIOR, 1, None),
        (None, 8, 1),
    )
    columns = "librarian_id loans_issued members_served late_returns payments_handled collected outstanding"
    activity = ask("librarian_activity", columns, payments=payments)
    assert activity == [(SENIOR, 4, 2, 1, 3, 4, 2), (ASSISTANT, 1, 1, 0, 0, 0, 0)]


def test_receivables_aging(ask):
    return_dates = [at("2025-03-16"), at("2025-03-15 23:59"), None]
    loans = make_rows(
        "id member_id actualreturndate",
        *(
            (loan_id, TARDY, returned_at)
            for loan_id, returned_at in enumerate(return_dates)
        ),
    )
    payments = bills(
        "borrowingid totalamount status",
        (0, 1, 0),
        (1, 2, 0),
        (2, 4, 0),
        (9, 8, 0),
        (0, 16, None),
    )
    aging_buckets = ask(
        "receivables_aging",
        "member_id days_to_30 days_31_60 undated",
        borrows=loans,
        payments=payments,
    )
    assert aging_buckets == [(TARDY, 1, 2, 4), (None, 0, 0, 8)]


def test_150_week_old_loan_affects_forecast(ask):
    def run_forecast(*borrow_dates: str) -> list[tuple]:
        loans = make_rows(
            "id copy_id borrowdate",
            *(
                (loan_id, 77, at(borrow_date))
                for loan_id, borrow_date in enumerate(borrow_dates)
            ),
        )
        return ask(
            "category_demand_forecast",
            "category_id week_start forecast_loans",
            borrows=loans,
        )

    assert run_forecast("2021-01-04", "2025-02-10") != run_forecast(
        "2021-01-04", "2022-04-04", "2025-02-10"
    )
