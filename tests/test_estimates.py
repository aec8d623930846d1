"""Tests that approximate aggregates stay within their error bounds."""

import pytest

from lendlake import analytics
from tests.support.spark import collect_dicts, collect_tuples
from tests.support.tables import query_duckdb

BORROWERS_SQL = """
select category_id, date_trunc('month', borrowdate)::date as month_start, count(*), count(distinct member_id)
from borrows join bookcopies on bookcopies.id = copy_id join books on books.id = book_id
where member_id is not null and borrowdate is not null and category_id is not null
group by category_id, rollup (month_start)
"""

FINES_SQL = """
select category_id, list(fineamount) as fines
from payments
join borrows on borrows.id = borrowingid join bookcopies on bookcopies.id = copy_id join books on books.id = book_id
where fineamount > 0
group by category_id
"""


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def source(request, export):
    return export(request.param)


def test_distinct_borrowers_are_within_five_percent(spark, source):
    exact_counts = {
        tuple(row.values())[:3]: tuple(row.values())[3]
        for row in query_duckdb(source, BORROWERS_SQL).to_pylist()
    }
    estimates = collect_tuples(analytics.approx_distinct_borrowers(spark, source))
    assert len(estimates) == len(exact_counts)
    for *group_key, estimate in estimates:
        assert (
            abs(estimate - exact_counts[tuple(group_key)])
            <= 0.05 * exact_counts[tuple(group_key)]
        )


def test_fine_percentile_rank_error_is_within_half_a_percent(spark, source):
    fines_by_category = {
        row["category_id"]: row["fines"]
        for row in query_duckdb(source, FINES_SQL).to_pylist()
    }
    estimates = collect_dicts(analytics.approx_fine_percentiles(spark, source))
    assert len(estimates) == len(fines_by_category)
    for row in estimates:
        fines = fines_by_category[row["category_id"]]
        assert row["fine_count"] == len(fines)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in fines
            assert (
                sum(fine < row[name] for fine in fines)
                <= (quantile + 0.005) * len(fines) + 1
            )
            assert (
                sum(fine <= row[name] for fine in fines)
                >= (quantile - 0.005) * len(fines) - 1
            )
