"""Tests that the shuffle volume of a small batch does not scale with table size."""

from decimal import Decimal

import pytest

from lendlake.catalog import JOBS
from tests.support.branch import NEWCOMER, PUNCTUAL, SCHOOL, build_branch_tables
from tests.support.spark import get_shuffle_write_bytes, collect_dicts, settings
from tests.support.tables import at, to_multiset, make_rows, write_export

DAY = at("2025-04-16")
FEEDS = {
    "desk_events": make_rows(
        "event_id ts kind member_id book_id copy_id reserve_id",
        *(
            (copy_id, DAY, "return", None, None, copy_id, None)
            for copy_id in (10, 11, 20, 77)
        ),
        *(
            (member_id, DAY, "checkout", member_id, None, 77, None)
            for member_id in (PUNCTUAL, SCHOOL, NEWCOMER)
        ),
        *(
            (book_id, DAY, "reserve", NEWCOMER, book_id, None, book_id)
            for book_id in (101, 105, 117)
        ),
    ),
    "loan_returns": make_rows(
        "return_id borrow_id actualreturndate",
        *((return_id, return_id % 5, DAY) for return_id in range(10)),
    ),
}


def library_with_unrelated_members(count: int) -> dict:
    """Return the branch tables with ``count`` extra members, each with an overdue loan, a bill and a reservation."""
    ids = [10_000 + i * 2_654_435_761 % 2**40 for i in range(count)]
    tables = build_branch_tables(**FEEDS)
    tables["members"] += make_rows("id", *zip(ids))
    tables["books"] += make_rows(
        "id priceperday", *((key, Decimal(key % 9999)) for key in ids)
    )
    tables["bookcopies"] += make_rows("id book_id", *zip(ids, ids))
    loans = ((key, key, key, at("2025-01-01")) for key in ids)
    tables["borrows"] += make_rows("id member_id copy_id expectedreturndate", *loans)
    tables["payments"] += make_rows("paymentid borrowingid", *zip(ids, ids))
    tables["reserves"] += make_rows("id book_id member_id", *zip(ids, ids, ids))
    return tables


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return [
        write_export(
            tmp_path_factory.mktemp("large"), library_with_unrelated_members(size)
        )
        for size in (20_000, 200_000)
    ]


@pytest.mark.parametrize(
    "job", ["stream_circulation", "stream_late_fees", "record_returns"]
)
def test_small_batch_shuffle_does_not_scale_with_table_size(
    spark, exports, tmp_path, job
):
    shuffle_bytes, results = [], []
    # The batch fits under this broadcast threshold, but even a single column of the large tables exceeds it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        for export in exports:
            initial_bytes = get_shuffle_write_bytes(spark)
            results.append(
                to_multiset(
                    collect_dicts(JOBS[job](spark, export, tmp_path / export.name))
                )
            )
            shuffle_bytes.append(get_shuffle_write_bytes(spark) - initial_bytes)
    assert results[0] and results[0] == results[1]
    assert 0 < shuffle_bytes[1] < 1.5 * shuffle_bytes[0] < 100_000
