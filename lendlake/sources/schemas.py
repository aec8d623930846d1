"""Schemas and keys for the nine stored tables and the input feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

ID = "bigint"
INT = "int"
TEXT = "string"
TIME = "timestamp_ntz"
PRICE = "decimal(10,2)"
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Schema:
    """The schema of a table or feed.

    ``columns`` maps names to Spark types, key first. ``required`` lists the other columns that should never
    be null, and ``parents`` maps each foreign key to its parent table. Neither constraint is enforced on read;
    the integrity audit counts the violations.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key of a table, or the message id of a feed."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_TABLE_SCHEMAS = (
    Schema("categories", {"id": ID, "name": TEXT}),
    Schema(
        "librarians",
        {
            "id": ID,
            "fullname": TEXT,
            "email": TEXT,
            "phonenumber": TEXT,
            "workschedule": TEXT,
            "role": TEXT,
        },
    ),
    Schema(
        "books",
        {
            "id": ID,
            "title": TEXT,
            "category_id": ID,
            "category": TEXT,
            "priceperday": PRICE,
            "isbn": TEXT,
            "publisher": TEXT,
            "booklanguage": TEXT,
            "publicationyear": INT,
        },
        parents={"category_id": "categories"},
    ),
    Schema(
        "bookcopies",
        {"id": ID, "book_id": ID, "serialnumber": TEXT, "availability": INT},
        required=("book_id",),
        parents={"book_id": "books"},
    ),
    Schema("addresses", {"id": ID, "street": TEXT, "city": TEXT, "postalcode": TEXT}),
    Schema(
        "members",
        {
            "id": ID,
            "fullname": TEXT,
            "email": TEXT,
            "address_id": ID,
            "membershiptype": TEXT,
            "dateofregistration": TIME,
            "status": INT,
        },
        parents={"address_id": "addresses"},
    ),
    Schema(
        "borrows",
        {
            "id": ID,
            "member_id": ID,
            "copy_id": ID,
            "employee_id": ID,
            "borrowdate": TIME,
            "expectedreturndate": TIME,
            "actualreturndate": TIME,
            "serialnumber": TEXT,
        },
        required=("member_id", "copy_id"),
        parents={
            "member_id": "members",
            "copy_id": "bookcopies",
            "employee_id": "librarians",
        },
    ),
    Schema(
        "reserves",
        {"id": ID, "book_id": ID, "member_id": ID, "reservationdate": TIME},
        required=("book_id", "member_id"),
        parents={"book_id": "books", "member_id": "members"},
    ),
    Schema(
        "payments",
        {
            "paymentid": ID,
            "borrowingid": ID,
            "employeeid": ID,
            "amount": MONEY,
            "fineamount": MONEY,
            "totalamount": MONEY,
            "note": TEXT,
            "status": INT,
        },
        required=("borrowingid",),
        parents={"borrowingid": "borrows", "employeeid": "librarians"},
    ),
)

TABLES = {schema.name: schema for schema in _TABLE_SCHEMAS}

# Log of applied feed messages, published with the stored tables so that no message is applied twice.
APPLIED_MESSAGES = Schema("applied_messages", {"message_id": ID, "feed": TEXT})

LOAN_REQUESTS = Schema(
    "loan_requests",
    {
        "request_id": ID,
        "batch_id": ID,
        "member_id": ID,
        "copy_id": ID,
        "employee_id": ID,
        "borrowdate": TIME,
        "expectedreturndate": TIME,
        "serialnumber": TEXT,
    },
)

LOAN_RETURNS = Schema(
    "loan_returns",
    {
        "return_id": ID,
        "borrow_id": ID,
        "actualreturndate": TIME,
        "copy_id": ID,
        "book_id": ID,
        "member_id": ID,
        "slipdate": TEXT,
    },
)

DESK_EVENTS = Schema(
    "desk_events",
    {
        "event_id": ID,
        "ts": TIME,
        "kind": TEXT,
        "member_id": ID,
        "book_id": ID,
        "copy_id": ID,
        "employee_id": ID,
        "borrow_id": ID,
        "expectedreturndate": TIME,
        "reserve_id": ID,
        "received_ts": TIME,
    },
)

PAYMENT_RECEIPTS = Schema(
    "payment_receipts", {"receipt_id": ID, "paymentid": ID, "amount": MONEY}
)

EVENT_OUTCOMES = Schema(
    "outcomes", {"event_id": ID, "kind": TEXT, "is_valid": "boolean", "outcome": TEXT}
)
REJECTED_EVENTS = Schema("rejected_events", {**DESK_EVENTS.columns, "reason": TEXT})
ARCHIVES = {
    name: Schema(f"archived_{name}", TABLES[name].columns)
    for name in ("borrows", "payments")
}

# Auxiliary tables maintained by jobs. Each is empty until first written, and is always copied with the stored tables.
SIDE_TABLES = {
    schema.name: schema
    for schema in (
        APPLIED_MESSAGES,
        EVENT_OUTCOMES,
        REJECTED_EVENTS,
        *ARCHIVES.values(),
    )
}
