"""An in-memory reference implementation that applies the lending rules one row at a time."""

from copy import deepcopy
from datetime import datetime, timedelta
from decimal import Decimal

from lendlake import Library
from tests.support.spark import collect_dicts
from tests.support.tables import SCHEMAS, Rows, to_multiset

MUTABLE_TABLES = ("borrows", "bookcopies", "reserves", "payments")


def deduplicate_messages(messages: Rows) -> Rows:
    """Deduplicate and sort a feed by message id."""
    messages_by_id = {next(iter(message.values())): message for message in messages}
    return [messages_by_id[message_id] for message_id in sorted(messages_by_id)]


class ReferenceLibrary:
    """Reference model that holds each table as a dictionary keyed by id and updates it in place."""

    def __init__(self, tables: dict[str, Rows]):
        self.before = {
            name: {row[SCHEMAS[name].key]: row for row in rows}
            for name, rows in tables.items()
        }
        self.tables = deepcopy(self.before)
        self.loans, self.copies, self.reserves, self.bills = (
            self.tables[name] for name in MUTABLE_TABLES
        )

    def knows(self, **ids: int | None) -> bool:
        """Return whether each named table contains a row with the given id."""
        return all(row_id in self.tables[name] for name, row_id in ids.items())

    def open_loans(self, column: str, value: int | None) -> Rows:
        """Return the open loans for a member or copy."""
        loans = [
            loan
            for loan in self.loans.values()
            if value is not None and loan[column] == value
        ]
        return [loan for loan in loans if loan["actualreturndate"] is None]

    def overdue_loans(self, member_id: int | None, as_of: datetime) -> Rows:
        """Return a member's overdue loans, which block further borrowing."""
        return [
            loan
            for loan in self.open_loans("member_id", member_id)
            if (loan["expectedreturndate"] or as_of) < as_of
        ]

    def queue(self, book_id: int | None) -> list[int]:
        """Return the ids of members waiting for a book in reservation order, excluding unknown members."""
        reservations = [
            row
            for row in self.reserves.values()
            if book_id is not None and row["book_id"] == book_id
        ]
        reservations.sort(
            key=lambda row: (row["reservationdate"] or datetime.min, row["id"])
        )
        return [
            row["member_id"]
            for row in reservations
            if self.knows(members=row["member_id"])
        ]

    def reserve(self, reservation_id: int, event: dict) -> None:
        """Insert a reservation with the given id from a reservation event."""
        self._add(
            "reserves",
            reservation_id,
            event["book_id"],
            event["member_id"],
            event["ts"],
        )

    def lend(
        self,
        member_id: int,
        copy_id: int,
        employee_id: int | None,
        borrowed_at: datetime,
        due_at: datetime,
    ) -> dict:
        """Create a loan and mark its copy as unavailable."""
        self.copies[copy_id]["availability"] = 0
        serial = self.copies[copy_id]["serialnumber"]
        return self._add(
            "borrows",
            max([0, *self.loans]) + 1,
            member_id,
            copy_id,
            employee_id,
            borrowed_at,
            due_at,
            None,
            serial,
        )

    def hand_over(self, copy_id: int, member_id: int, as_of: datetime) -> dict:
        """Lend a copy to a member and delete their reservations for that book."""
        reservation_key = (self.copies[copy_id]["book_id"], member_id)
        for row in list(self.reserves.values()):
            if (row["book_id"], row["member_id"]) == reservation_key:
                del self.reserves[row["id"]]
        return self.lend(
            member_id,
            copy_id,
            min(self.tables["librarians"]),
            as_of,
            as_of + timedelta(days=14),
        )

    def close(self, return_dates: dict[int, datetime]) -> list[int]:
        """Close loans, bill late returns and mark copies available. Return distinct copy ids by return time."""
        returned_copies = []
        for loan_id, returned_at in return_dates.items():
            loan = self.loans[loan_id]
            loan["actualreturndate"] = returned_at
            if self.knows(bookcopies=loan["copy_id"]):
                self.copies[loan["copy_id"]]["availability"] = 1
                self._bill(loan)
                returned_copies.append((returned_at, loan["copy_id"]))
        return list(dict.fromkeys(copy_id for _, copy_id in sorted(returned_copies)))

    def take_back(self, return_dates: dict[int, datetime], as_of: datetime) -> None:
        """Close loans, then lend each copy to the first member in its reservation queue with no overdue loans."""
        for copy_id in self.close(return_dates):
            for member_id in self.queue(self.copies[copy_id]["book_id"]):
                if not self.overdue_loans(member_id, as_of):
                    self.hand_over(copy_id, member_id, as_of)
                    break

    def assert_agrees_with(self, db: Library) -> None:
        """Assert that the mutable tables match ``db``. New loans and bills may have any unique ids above existing ones."""
        published = {}
        for name in MUTABLE_TABLES:
            rows = collect_dicts(db.table(name).rows)
            published[name] = {row[SCHEMAS[name].key]: row for row in rows}
            assert len(published[name]) == len(rows), f"{name} repeats a key"
        actual = self._unnumbered(published)
        expected = self._unnumbered(self.tables)
        for name in MUTABLE_TABLES:
            assert to_multiset(actual[name].values()) == to_multiset(
                expected[name].values()
            ), f"{name} differs"

    def _unnumbered(self, tables: dict[str, dict]) -> dict[str, dict]:
        """Copy the tables, dropping newly generated ids and replacing each bill's loan id with the loan's values."""
        tables = deepcopy(tables)
        for name in ("borrows", "payments"):
            max_existing_id = max([0, *self.before[name]])
            for row_id, row in tables[name].items():
                if row_id > max_existing_id:
                    del row[SCHEMAS[name].key]
        for bill in tables["payments"].values():
            if bill["borrowingid"] in tables["borrows"]:
                bill["borrowingid"] = frozenset(
                    tables["borrows"][bill["borrowingid"]].items()
                )
        return tables

    def _add(self, table_name: str, *values: object) -> dict:
        self.tables[table_name][values[0]] = dict(
            zip(SCHEMAS[table_name].columns, values, strict=True)
        )
        return self.tables[table_name][values[0]]

    def _bill(self, loan: dict) -> None:
        borrowed_at = loan["borrowdate"]
        due_at = loan["expectedreturndate"]
        returned_at = loan["actualreturndate"]
        book = self.tables["books"].get(self.copies[loan["copy_id"]]["book_id"])
        is_billed = any(
            bill["borrowingid"] == loan["id"] for bill in self.bills.values()
        )
        if book is None or is_billed or due_at is None or returned_at <= due_at:
            return
        fine = Decimal("5.00") * (returned_at.date() - due_at.date()).days
        can_compute_fee = borrowed_at is not None and book["priceperday"] is not None
        fee = (
            book["priceperday"] * (returned_at.date() - borrowed_at.date()).days
            if can_compute_fee
            else None
        )
        amounts = fee, fine, fee + fine if can_compute_fee else None
        self._add(
            "payments",
            max([0, *self.bills]) + 1,
            loan["id"],
            loan["employee_id"],
            *amounts,
            "Late return",
            0,
        )
