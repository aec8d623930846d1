"""Tests for report results, parameters and sort order."""

from decimal import Decimal

import pytest

from lendlake import Library, reports
from tests.support.branch import ASSISTANT, NEWCOMER, PUNCTUAL, SCHOOL, SENIOR, TARDY
from tests.support.spark import make_feed_df, collect_tuples


def test_due_soon_window_bounds_are_inclusive(spark, branch):
    columns = ("title", "days_remaining")
    assert collect_tuples(reports.due_soon(spark, branch), *columns) == [
        ("River Kingdoms", 4),
        ("Short Laughs", 7),
    ]
    assert collect_tuples(
        reports.due_soon(spark, branch, "2025-04-19 10:00", days=3), *columns
    ) == [("River Kingdoms", 0)]


def test_overdue_loans_includes_accrued_fines(spark, branch):
    columns = ("member_name", "days_overdue", "estimated_fine", "payment_created")
    current_df = reports.overdue_loans(spark, branch)
    assert collect_tuples(current_df, *columns) == [
        ("Tam Oddle", 31, 155, "No"),
        ("Orbury School", 12, 60, "No"),
    ]
    at_due_time_df = reports.overdue_loans(
        spark, branch, "2025-04-03 10:00", fine_per_day=Decimal("0.10")
    )
    assert collect_tuples(at_due_time_df, *columns) == [
        ("Tam Oddle", 19, Decimal("1.90"), "No")
    ]


def test_idle_books_includes_books_without_copies(spark, branch):
    assert collect_tuples(reports.idle_books(spark, branch), "id") == [(120,)]
    assert sorted(
        collect_tuples(reports.idle_books(spark, branch, months=1), "id")
    ) == [(105,), (120,)]


def test_new_members_covers_full_calendar_year(spark, branch):
    assert sorted(collect_tuples(reports.new_members(spark, branch), "id")) == [
        (TARDY,),
        (NEWCOMER,),
    ]
    assert collect_tuples(reports.new_members(spark, branch, "2024-01-01"), "id") == [
        (SCHOOL,)
    ]


def test_available_copies_by_category_excludes_fully_checked_out_categories(
    spark, branch
):
    assert collect_tuples(reports.available_copies_by_category(spark, branch)) == [
        ("History", 1),
        ("Maps", 0),
        ("Poetry", 0),
    ]


def test_popular_categories_excludes_categories_without_copies(spark, branch):
    assert collect_tuples(reports.popular_categories(spark, branch)) == [
        ("History", 3),
        ("Comedy", 1),
        ("Tech", 1),
    ]


def test_account_summary_without_bills_has_zero_count_and_null_balance(spark, branch):
    summary_df = reports.member_account_summary(spark, branch, member_id=SCHOOL)
    assert [row[-5:] for row in collect_tuples(summary_df)] == [
        ("Active", 2, 1, 0, None)
    ]


def test_monthly_revenue_groups_by_return_month(spark, branch):
    assert collect_tuples(reports.monthly_revenue(spark, branch)) == [
        (2025, 1, 1, 34, 15, 49)
    ]


def test_null_payment_status_forms_separate_unpaid_group(spark):
    db = Library.from_frames(
        spark,
        payments=make_feed_df(spark, "payments", "paymentid status", (1, 0), (2, None)),
    )
    assert (
        collect_tuples(reports.payment_status_summary(spark, db))
        == [("Unpaid", 1, None)] * 2
    )


@pytest.mark.parametrize(
    ("report", "argument", "column", "expected"),
    [
        (reports.available_copies, "river kingdoms ", "serialnumber", ["SN-77"]),
        (reports.books_in_category, "MAPS", "title", ["Old Atlas"]),
        (reports.high_fines, Decimal("14.99"), "days_late", [3]),
        (reports.high_fines, Decimal("15.00"), "days_late", []),
        (reports.librarians_by_role, "assistant", "id", [ASSISTANT]),
        (reports.loans_by_librarian, ASSISTANT, "borrow_id", [1]),
        (reports.member_by_name, "Noa Quill", "city", ["Orbury"]),
        (reports.member_by_name, "Tam Oddle", "city", []),
        (reports.member_loan_history, SCHOOL, "serialnumber", ["SN-10", "SN-77"]),
        (reports.member_loan_history_brief, TARDY, "title", ["Gears and Levers"]),
        (reports.member_payment_history, PUNCTUAL, "paymentid", []),
        (reports.payments_by_librarian, SENIOR, "processed_by", ["Sel Marrow"]),
        (reports.reservation_queue, 101, "id", []),
        (reports.reservation_queue_brief, 105, "fullname", ["Ila Verrin", "Noa Quill"]),
        (
            reports.reservations_by_title,
            "Gears and Levers",
            "fullname",
            ["Ila Verrin", "Noa Quill"],
        ),
        (reports.title_availability, "River Kingdoms", "availability", [0, 0, 1]),
    ],
)
def test_report_filters_by_argument(spark, branch, report, argument, column, expected):
    assert (
        sorted(
            value
            for (value,) in collect_tuples(report(spark, branch, argument), column)
        )
        == expected
    )


def test_loan_history_excludes_unknown_members(spark, odd):
    assert not reports.member_payment_history(spark, odd, 999_999).isEmpty()
    assert reports.member_loan_history(spark, odd, 999_999).isEmpty()


@pytest.mark.parametrize(
    ("report", "columns", "descending"),
    [
        (reports.available_copies_by_category, "available_copies", True),
        (reports.average_fine_by_category, "avg_fine_amount", True),
        (reports.books_in_category, "title", False),
        (reports.due_soon, "expectedreturndate", False),
        (reports.high_fines, "fineamount", True),
        (reports.librarian_workload, "borrowings_handled", True),
        (reports.loans_per_member, "books_borrowed", True),
        (reports.member_payment_history, "borrowdate", True),
        (reports.members_with_unpaid, "total_unpaid", True),
        (reports.monthly_revenue, "year month", True),
        (reports.most_borrowed_titles, "borrow_count", True),
        (reports.overdue_loans, "days_overdue", True),
        (reports.payments_by_librarian, "paymentid", False),
        (reports.popular_categories, "borrow_count", True),
        (reports.reservation_queue, "reservationdate", False),
        (reports.reservation_queue_brief, "reservationdate", False),
        (reports.top_paying_members, "total_paid", True),
        (reports.unpaid_payments, "totalamount", True),
    ],
)
def test_sorted_reports_treat_null_as_the_smallest_value(
    cluster, odd, report, columns, descending
):
    def sort_key(value):
        return (
            value is not None,
            value.rstrip(" ").lower() if isinstance(value, str) else value,
        )

    keys = [
        tuple(map(sort_key, row))
        for row in collect_tuples(report(cluster, odd), *columns.split())
    ]
    assert len(set(keys)) > 1
    assert keys == sorted(keys, reverse=descending)
