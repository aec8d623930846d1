"""A randomly generated library dataset that covers edge cases. All names and texts are fictional.

Any non-key value may be null and any foreign key may be orphaned. Foreign keys are skewed: one member, book and copy
each get about a third of the references. Timestamps are coarse, so they tie with each other and with job thresholds.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

from lendlake import defaults
from tests.support.tables import SCHEMAS, Rows, at

_CATEGORY_IDS = list(range(1, 9))
_LIBRARIAN_IDS = [defaults.LIBRARIAN_ID, *range(2006, 2012)]
_BOOK_IDS = [defaults.BESTSELLER_ID, defaults.BOOK_ID, *range(110, 128), 2**40]
_COPY_IDS = [*range(1, 60), 0, -7, 2**35]
_ADDRESS_IDS = list(range(1, 7))
_MEMBER_IDS = [
    defaults.LARGEST_ACCOUNT_ID,
    defaults.MEMBER_ID,
    *range(1040, 1100),
    0,
    2**33,
]
_LOAN_IDS = [*range(1, 900, 2), 2**34]
_BILL_IDS = list(range(10, 260))
_UNKNOWN_ID = 999_999

_CONFUSABLE_STRINGS = ["", " ", "Café", "Café", "CAFÉ  ", "Жук", "жУК", "a\nb"]
_BOUNDARY_TIMES = [
    defaults.AS_OF,
    defaults.AS_OF - timedelta(microseconds=1),
    at("2025-04-22 12:00"),
    at("2024-10-15 12:00"),
    at("2025-01-01"),
    # New York DST transitions: the first of these times does not exist and the last is ambiguous.
    at("2025-03-09 02:30"),
    at("2025-03-09 03:15"),
    at("2024-11-03 01:30"),
]
_SLIP_DATES = ["2025-04-10", "2025-04-14 23:59:59", "2025-03-09 02:30:00", "2025-04-15"]
_MALFORMED_DATES = [
    "2025-02-30",
    "2025-4-10",
    "2025-04-10 24:00:00",
    " 2025-04-10",
    "2025-04-10\n",
    "soon",
    "",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate all stored tables and feeds."""
    rng = _DataGenerator(seed)
    stored_tables = (
        _generate_stock_tables(rng)
        | _generate_people_tables(rng)
        | _generate_lending_tables(rng)
    )
    return stored_tables | _generate_feeds(rng, stored_tables)


class _DataGenerator(random.Random):
    def maybe(self, value: object, nulls: float = 0.06) -> object:
        return None if self.random() < nulls else value

    def one_of(self, *values: object) -> object:
        return self.maybe(self.choice(values))

    def id_from(self, ids: Sequence[int]) -> int | None:
        return self.maybe(
            self.choices(
                [ids[0], ids[1], self.choice(ids), _UNKNOWN_ID], [8, 1, 15, 1]
            )[0],
            nulls=0.04,
        )

    def spelling(self, *texts: str) -> str | None:
        text = self.choice(texts)
        return self.one_of(
            text,
            text,
            text.upper(),
            f"{text}  ",
            f" {text}",
            f"{text}\t",
            self.choice(_CONFUSABLE_STRINGS),
        )

    def time(self, min_day_offset: int, max_day_offset: int) -> datetime:
        if self.random() < 0.06:
            return self.choice(_BOUNDARY_TIMES)
        return defaults.AS_OF + timedelta(
            hours=12 * self.randint(2 * min_day_offset, 2 * max_day_offset)
        )

    def money(self) -> Decimal | None:
        return self.one_of(
            *map(
                Decimal, ["0.00", "5.00", "10.00", "10.01", "35.50", "-10.00", "120.25"]
            )
        )

    def table(
        self, name: str, ids: Sequence[int], make_values: Callable[[], tuple]
    ) -> Rows:
        return [
            dict(zip(SCHEMAS[name].columns, (row_id, *make_values()), strict=True))
            for row_id in ids
        ]

    def feed(
        self, name: str, num_messages: int, make_values: Callable[[], tuple]
    ) -> Rows:
        rows = self.table(name, range(1, num_messages + 1), make_values)
        rows += self.choices(rows, k=num_messages // 8)
        return self.sample(rows, len(rows))


def _generate_stock_tables(rng: _DataGenerator) -> dict[str, Rows]:
    make_category_name = partial(rng.spelling, defaults.CATEGORY_NAME, "Maps")

    def make_book() -> tuple:
        title = rng.spelling(
            defaults.STOCKED_TITLE, defaults.RESERVED_TITLE, "Owls \U0001f989"
        )
        price = rng.one_of(
            Decimal("0.00"), Decimal("0.35"), Decimal("2.00"), Decimal("99999999.99")
        )
        return (
            title,
            rng.id_from(_CATEGORY_IDS[:6]),
            make_category_name(),
            price,
            rng.one_of("0-0"),
            None,
            "",
            rng.one_of(1999),
        )

    def make_copy() -> tuple:
        return (
            rng.id_from(_BOOK_IDS),
            rng.spelling(f"sn-{rng.randrange(40)}"),
            rng.one_of(0, 1, 1, 2),
        )

    return {
        "categories": rng.table(
            "categories", _CATEGORY_IDS, lambda: (make_category_name(),)
        ),
        "books": rng.table("books", _BOOK_IDS, make_book),
        "bookcopies": rng.table("bookcopies", _COPY_IDS, make_copy),
    }


def _generate_people_tables(rng: _DataGenerator) -> dict[str, Rows]:
    make_name = partial(rng.spelling, defaults.MEMBER_NAME, "Pell Dunmow")

    def make_librarian() -> tuple:
        return (
            make_name(),
            rng.one_of("desk@example.org"),
            None,
            "Morning",
            rng.spelling(defaults.LIBRARIAN_ROLE),
        )

    def make_member() -> tuple:
        email = rng.spelling(f"m{rng.randrange(25)}@example.org")
        member_type = rng.spelling("Student", "Family")
        return (
            make_name(),
            email,
            rng.id_from(_ADDRESS_IDS),
            member_type,
            rng.maybe(rng.time(-400, 300)),
            rng.one_of(0, 1, 2),
        )

    return {
        "librarians": rng.table("librarians", _LIBRARIAN_IDS, make_librarian),
        "addresses": rng.table(
            "addresses",
            _ADDRESS_IDS,
            lambda: (rng.spelling("Mill Lane"), "Orbury", "00120"),
        ),
        "members": rng.table("members", _MEMBER_IDS, make_member),
    }


def _generate_lending_tables(rng: _DataGenerator) -> dict[str, Rows]:
    def make_loan() -> tuple:
        borrowed_at = rng.time(rng.choice([-20, -250]), 1)
        due_at = borrowed_at + timedelta(days=rng.choice([14, 14, 14, 7, 45, 0, -2]))
        returned_at = due_at + timedelta(
            hours=rng.choice([-400, -120, -12, 0, 1, 12, 96, 900])
        )
        returned_at = rng.maybe(
            returned_at, nulls=0.8 if due_at >= defaults.AS_OF else 0.1
        )
        foreign_keys = (
            rng.id_from(_MEMBER_IDS),
            rng.id_from(_COPY_IDS[:-8] + _COPY_IDS[-3:]),
            rng.id_from(_LIBRARIAN_IDS[:-1]),
        )
        return (
            *foreign_keys,
            rng.maybe(borrowed_at),
            rng.maybe(due_at),
            returned_at,
            rng.one_of("sn-1", "typo"),
        )

    def make_reservation() -> tuple:
        return (
            rng.id_from(_BOOK_IDS),
            rng.id_from(_MEMBER_IDS),
            rng.maybe(rng.time(-6, 2)),
        )

    def make_bill() -> tuple:
        amounts = rng.money(), rng.money(), rng.money()
        return (
            rng.id_from(_LOAN_IDS),
            rng.id_from(_LIBRARIAN_IDS),
            *amounts,
            rng.spelling("Note"),
            rng.one_of(0, 1, 1, 2),
        )

    return {
        "borrows": rng.table("borrows", _LOAN_IDS, make_loan),
        "reserves": rng.table(
            "reserves", rng.sample(range(1, 200), 90), make_reservation
        ),
        "payments": rng.table("payments", _BILL_IDS, make_bill),
    }


def _generate_feeds(
    rng: _DataGenerator, stored_tables: dict[str, Rows]
) -> dict[str, Rows]:
    open_loan_ids = [
        loan["id"]
        for loan in stored_tables["borrows"]
        if loan["actualreturndate"] is None
    ]
    pick_member, pick_copy, pick_book, pick_librarian = (
        partial(rng.id_from, ids)
        for ids in (_MEMBER_IDS, _COPY_IDS, _BOOK_IDS, _LIBRARIAN_IDS)
    )

    def make_request() -> tuple:
        dates = rng.maybe(rng.time(-30, 0)), rng.maybe(rng.time(-5, 14))
        return (
            rng.id_from(range(1, 50)) or 1,
            pick_member(),
            pick_copy(),
            pick_librarian(),
            *dates,
            rng.one_of("typed"),
        )

    def make_return() -> tuple:
        scan_values = rng.id_from(
            rng.choice([open_loan_ids, open_loan_ids, _LOAN_IDS])
        ), rng.maybe(rng.time(-3, 0))
        slip_date = rng.one_of(*_SLIP_DATES * 4, *_MALFORMED_DATES)
        variants = [
            (*scan_values, None, None, None, None),
            (None, None, pick_copy(), rng.maybe(pick_book(), nulls=0.8), None, None),
            (None, None, None, pick_book(), rng.maybe(pick_member(), nulls=0.8), None),
            (None, None, pick_copy(), None, pick_member(), slip_date),
        ]
        return rng.choices(variants, [6, 1, 1, 5])[0]

    def make_event() -> tuple:
        ts = rng.time(0, 40)
        event_type = rng.one_of(
            *["checkout", "return"] * 6, *["reserve"] * 3, "Return", ""
        )
        due_at = rng.maybe(
            ts + timedelta(days=rng.choice([14] * 6 + [7] * 6 + [0, -1]))
        )
        foreign_keys = (
            pick_member(),
            pick_book(),
            pick_copy(),
            pick_librarian(),
            rng.id_from(open_loan_ids),
        )
        received_at = ts + timedelta(minutes=rng.choice([0, 1, 60, 61, 9000]))
        return (
            rng.maybe(ts),
            event_type,
            *foreign_keys,
            due_at,
            rng.maybe(rng.randrange(180, 280)),
            received_at,
        )

    def make_receipt() -> tuple:
        bill = rng.choice(stored_tables["payments"][:40])
        return rng.one_of(*[bill["paymentid"]] * 9, _UNKNOWN_ID), rng.one_of(
            *[bill["totalamount"]] * 3, rng.money()
        )

    return {
        "loan_requests": rng.feed("loan_requests", 100, make_request),
        "loan_returns": rng.feed("loan_returns", 220, make_return),
        "desk_events": rng.feed("desk_events", 500, make_event),
        "payment_receipts": rng.feed("payment_receipts", 80, make_receipt),
    }
