"""Test data for a branch library with four books, four members and five loans. All names and titles are fictional.

At the default as-of time, 2025-04-15 12:00, loans 1 and 4 are overdue, loans 2 and 3 are due within a week, and loan 5
was returned late and has been paid for.
"""

from decimal import Decimal

from tests.support.tables import Rows, at, make_rows

PUNCTUAL = 1027
SCHOOL = 1030
TARDY = 1032
NEWCOMER = 1037
SENIOR, ASSISTANT = 2005, 2012


def build_branch_tables(**overrides: Rows) -> dict[str, Rows]:
    """Build the stored tables, using ``overrides`` to replace tables or add feeds."""
    return {
        **_build_stock_tables(),
        **_build_people_tables(),
        **_build_lending_tables(),
        **overrides,
    }


def _build_stock_tables() -> dict[str, Rows]:
    return {
        "categories": make_rows(
            "id name",
            (1, "Comedy"),
            (2, "History"),
            (3, "Tech"),
            (4, "Poetry"),
            (5, "Maps"),
        ),
        "books": make_rows(
            "id title category_id category priceperday",
            (101, "River Kingdoms", 2, "History", Decimal("2.00")),
            (105, "Gears and Levers", 3, "Tech", Decimal("3.50")),
            (117, "Short Laughs", 1, "Comedy", Decimal("1.25")),
            (120, "Old Atlas", 5, "Maps", Decimal("1.00")),
        ),
        "bookcopies": make_rows(
            "id book_id serialnumber availability",
            (10, 101, "SN-10", 0),
            (11, 101, "SN-11", 0),
            (77, 101, "SN-77", 1),
            (20, 105, "SN-20", 0),
            (30, 117, "SN-30", 0),
        ),
    }


def _build_people_tables() -> dict[str, Rows]:
    return {
        "addresses": make_rows(
            "id street city postalcode", (1, "1 Mill Lane", "Orbury", "00120")
        ),
        "members": make_rows(
            "id fullname email address_id dateofregistration status",
            (PUNCTUAL, "Ila Verrin", "ila@example.org", 1, at("2020-02-01"), 1),
            (
                SCHOOL,
                "Orbury School",
                "office@example.org",
                1,
                at("2024-12-31 23:59:59.999999"),
                1,
            ),
            (TARDY, "Tam Oddle", "tam@example.org", None, at("2025-01-01"), 0),
            (NEWCOMER, "Noa Quill", "noa@example.org", 1, at("2025-11-30"), None),
        ),
        "librarians": make_rows(
            "id fullname role",
            (SENIOR, "Sel Marrow", "Senior Librarian"),
            (ASSISTANT, "Ash Penner", "Assistant"),
        ),
    }


def _build_lending_tables() -> dict[str, Rows]:
    return {
        "borrows": make_rows(
            "id member_id copy_id employee_id borrowdate expectedreturndate actualreturndate",
            (
                1,
                TARDY,
                20,
                ASSISTANT,
                at("2025-03-01 10:00"),
                at("2025-03-15 10:00"),
                None,
            ),
            (
                2,
                PUNCTUAL,
                11,
                SENIOR,
                at("2025-04-05 10:00"),
                at("2025-04-19 10:00"),
                None,
            ),
            (
                3,
                PUNCTUAL,
                30,
                SENIOR,
                at("2025-04-08 12:00"),
                at("2025-04-22 12:00"),
                None,
            ),
            (
                4,
                SCHOOL,
                10,
                SENIOR,
                at("2025-03-20 10:00"),
                at("2025-04-03 10:00"),
                None,
            ),
            (
                5,
                SCHOOL,
                77,
                SENIOR,
                at("2025-01-01 10:00"),
                at("2025-01-15 10:00"),
                at("2025-01-18 09:00"),
            ),
        ),
        "reserves": make_rows(
            "id book_id member_id reservationdate",
            (1, 105, PUNCTUAL, at("2025-04-01")),
            (2, 105, NEWCOMER, at("2025-04-02")),
        ),
        "payments": make_rows(
            "paymentid borrowingid employeeid amount fineamount totalamount note status",
            (
                1,
                5,
                SENIOR,
                Decimal("34.00"),
                Decimal("15.00"),
                Decimal("49.00"),
                "Late return",
                1,
            ),
        ),
    }
