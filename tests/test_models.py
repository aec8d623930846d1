"""Tests that the models beat simple baselines on held-out loans, do not leak future data, and are deterministic."""

import math
from collections import Counter, defaultdict
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lendlake import Library, models, open_library
from lendlake.functions.clock import timestamp_lit
from lendlake.sources.schemas import TABLES
from tests.support.spark import collect_dicts, collect_tuples
from tests.support.tables import query_duckdb, to_multiset

READINGS_SQL = """
select distinct member_id, book_id, category_id, borrowdate < '2025-01-01' as is_history
from borrows join bookcopies on bookcopies.id = copy_id join books on books.id = book_id
where borrowdate is not null and member_id in (select id from members)
"""

LABELS_SQL = """
select id as borrow_id,
       case when expectedreturndate < '2025-04-15 12:00:00' then coalesce(actualreturndate > expectedreturndate, true)
       end as is_late
from borrows
where borrowdate >= '2025-01-01' and expectedreturndate is not null
"""

WEEKLY_LOANS_SQL = """
with loans as (
    select category_id, date_trunc('week', borrowdate)::date as monday
    from borrows join bookcopies on bookcopies.id = copy_id join books on books.id = book_id
),
weeks as (select id, date '2025-02-17' + 7 * unnest(range(12))::int as week_start from categories)
select id as category_id, week_start,
       if(week_start < '2025-04-14', count(*) filter (monday = week_start), null) as actual_loans,
       count(*) filter (monday between '2024-02-19' and '2025-02-16') / 52 as yearly_mean
from weeks left join loans on category_id = id
group by id, week_start
order by id, week_start
"""

MEMBER_FEATURES_SQL = """
select member_id, count(*) as loans, date '2025-04-15' - max(borrowdate)::date as idle_days,
       count(*) filter (actualreturndate > expectedreturndate) / count(*) as late_share
from borrows
where borrowdate is not null and member_id in (select id from members)
group by member_id
"""


@pytest.fixture(params=["odd", "branch", "empty"])
def small(request, export):
    return export(request.param)


@pytest.fixture
def sample(export):
    return export("sf0.1")


def with_modified_loans(spark, source, transform):
    db = open_library(spark, source)
    tables = {name: db.table(name).rows for name in TABLES}
    return Library.from_frames(
        spark, **tables | {"borrows": transform(db.borrows).repartition(5)}
    )


def get_books_by_member(source, is_history):
    books_by_member = defaultdict(dict)
    for row in query_duckdb(source, READINGS_SQL).to_pylist():
        if row["is_history"] == is_history:
            books_by_member[row["member_id"]][row["book_id"]] = row["category_id"]
    return books_by_member


class TestRecommendations:
    def test_hit_rate_beats_popularity_baseline(self, spark, sample):
        history = get_books_by_member(sample, True)
        holdout = get_books_by_member(sample, False)
        reader_counts = Counter(book for books in history.values() for book in books)
        books_by_popularity = sorted(
            reader_counts, key=lambda book: (-reader_counts[book], book)
        )
        baseline_hits = sum(
            any(
                book in holdout[member]
                for book in islice(
                    (book for book in books_by_popularity if book not in read_books), 10
                )
            )
            for member, read_books in history.items()
        )
        recommendations = collect_tuples(
            models.book_recommendations(spark, sample), "member_id", "book_id"
        )
        assert (
            len({member for member, book in recommendations if book in holdout[member]})
            > 1.1 * baseline_hits
        )

    def test_top_scores_match_brute_force_scoring(self, spark, export):
        history = get_books_by_member(export("sf0.001"), True)
        reader_counts = Counter(
            book for books in history.values() for book in books.items()
        )
        category_counts = Counter(
            category for books in history.values() for category in books.values()
        )
        weights = {
            category: count / category_counts.total()
            for category, count in category_counts.items()
        }
        category_counts_by_member = {
            member: Counter(books.values()) for member, books in history.items()
        }
        category_pairs = [
            list(combinations(books.values(), 2))
            for books in history.values()
            if len(books) > 1
        ]
        observed_match_rate = np.mean(
            [
                np.mean([left == right for left, right in member_pairs])
                for member_pairs in category_pairs
            ]
        )
        chance_match_rate = sum(weight**2 for weight in weights.values())
        loyalty = round(
            math.sqrt(
                (observed_match_rate - chance_match_rate) / (1 - chance_match_rate)
            ),
            2,
        )

        expected = []
        for member, member_category_counts in sorted(category_counts_by_member.items()):
            odds = {
                c: w * (1 + loyalty / (1 - loyalty) / w) ** member_category_counts[c]
                for c, w in weights.items()
            }
            lift = {
                c: 1 - loyalty + loyalty * odds[c] / sum(odds.values()) / w
                for c, w in weights.items()
            }
            scores = [
                n / reader_counts.total() * lift[c]
                for (book, c), n in reader_counts.items()
                if book not in history[member]
            ]
            expected += sorted(scores, reverse=True)[:4]
        result_df = models.book_recommendations(
            spark, export("sf0.001"), places=4
        ).orderBy("member_id", "place")
        assert [
            score for (score,) in collect_tuples(result_df, "score")
        ] == pytest.approx(expected)

    def test_ranks_unread_books_for_every_borrower(self, spark, small):
        history = get_books_by_member(small, True)
        recommendations = defaultdict(list)
        for member, *recommendation in sorted(
            collect_tuples(models.book_recommendations(spark, small))
        ):
            recommendations[member].append(recommendation)
        assert recommendations.keys() <= history.keys()
        for member, read_books in history.items():
            unread_books = {
                book for books in history.values() for book in books
            } - read_books.keys()
            assert [rank for rank, _, _ in recommendations[member]] == list(
                range(1, min(10, len(unread_books)) + 1)
            )
            assert len(
                {book for _, book, _ in recommendations[member]} & unread_books
            ) == len(recommendations[member])
            scores = [score for _, _, score in recommendations[member]]
            assert all(map(math.isfinite, scores)) and scores == sorted(
                scores, reverse=True
            )

    def test_ignores_loans_after_cutoff(self, spark, odd):
        pre_cutoff_db = with_modified_loans(
            spark,
            odd,
            lambda df: df.where(col("borrowdate") < timestamp_lit("2025-01-01")),
        )
        recommendations = [
            set(collect_tuples(models.book_recommendations(spark, db)))
            for db in (odd, pre_cutoff_db)
        ]
        assert recommendations[0] == recommendations[1]


class TestLateReturnRisk:
    def test_exceeds_auc_threshold_and_is_calibrated(self, spark, sample):
        loans_pdf = models.late_return_risk(spark, sample).dropna().toPandas()
        late_count = loans_pdf.is_late.sum()
        on_time_count = (~loans_pdf.is_late).sum()
        concordant_pairs = (
            loans_pdf.risk.rank()[loans_pdf.is_late].sum()
            - late_count * (late_count + 1) / 2
        )
        assert concordant_pairs / (late_count * on_time_count) > 0.65
        assert loans_pdf.risk.mean() == pytest.approx(
            loans_pdf.is_late.mean(), abs=0.03
        )

    def test_scores_every_new_loan(self, spark, small):
        scored_df = models.late_return_risk(spark, small)
        assert to_multiset(collect_dicts(scored_df.drop("risk"))) == to_multiset(
            query_duckdb(small, LABELS_SQL).to_pylist()
        )
        assert all(0 < risk < 1 for (risk,) in collect_tuples(scored_df, "risk"))

    def test_ignores_returns_after_cutoff(self, spark, odd):
        pre_cutoff_return_date = when(
            col("actualreturndate") < timestamp_lit("2025-01-01"),
            col("actualreturndate"),
        )
        pre_cutoff_db = with_modified_loans(
            spark,
            odd,
            lambda df: df.withColumn("actualreturndate", pre_cutoff_return_date),
        )
        risks = [
            set(collect_tuples(models.late_return_risk(spark, db), "borrow_id", "risk"))
            for db in (odd, pre_cutoff_db)
        ]
        assert risks[0] == risks[1]


class TestDemandForecast:
    @pytest.mark.parametrize(
        ("size", "share_of_baseline_error"), [("sf0.01", 1.0), ("sf0.1", 0.8)]
    )
    def test_beats_yearly_mean_baseline(
        self, spark, export, size, share_of_baseline_error
    ):
        weekly_pdf = query_duckdb(export(size), WEEKLY_LOANS_SQL).to_pandas()
        forecast_pdf = (
            models.category_demand_forecast(spark, export(size))
            .orderBy("category_id", "week_start")
            .toPandas()
        )
        total_abs_error = (
            (forecast_pdf.forecast_loans - weekly_pdf.actual_loans).abs().sum()
        )
        assert (
            total_abs_error
            < share_of_baseline_error
            * (weekly_pdf.yearly_mean - weekly_pdf.actual_loans).abs().sum()
        )

    def test_covers_every_category_and_week(self, spark, small):
        forecast_df = models.category_demand_forecast(spark, small)
        expected = query_duckdb(small, WEEKLY_LOANS_SQL).drop("yearly_mean").to_pylist()
        assert to_multiset(
            collect_dicts(forecast_df.drop("forecast_loans"))
        ) == to_multiset(expected)
        assert all(
            0 <= loans < math.inf
            for (loans,) in collect_tuples(forecast_df, "forecast_loans")
        )

    def test_ignores_loans_after_cutoff(self, spark, odd):
        pre_cutoff_db = with_modified_loans(
            spark,
            odd,
            lambda df: df.where(col("borrowdate") < timestamp_lit("2025-02-17")),
        )
        forecasts = [
            set(
                collect_tuples(
                    models.category_demand_forecast(spark, db).drop("actual_loans")
                )
            )
            for db in (odd, pre_cutoff_db)
        ]
        assert forecasts[0] == forecasts[1]


class TestSegments:
    @pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
    def test_clusters_are_compact_and_well_separated(self, spark, export, size):
        members_pdf = models.member_segments(spark, export(size)).toPandas()
        features = np.column_stack(
            [members_pdf.idle_days, members_pdf.late_share, np.log(members_pdf.loans)]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = members_pdf.segment.to_numpy() - 1
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
        assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()

    def test_covers_every_borrower(self, spark, small):
        members_df = models.member_segments(spark, small)
        assert to_multiset(collect_dicts(members_df.drop("segment"))) == to_multiset(
            query_duckdb(small, MEMBER_FEATURES_SQL).to_pylist()
        )
        assert all(
            1 <= segment <= 5 for (segment,) in collect_tuples(members_df, "segment")
        )

    def test_is_independent_of_partitioning(self, spark, odd):
        repartitioned_db = with_modified_loans(spark, odd, lambda df: df)
        assert set(
            collect_tuples(models.member_segments(spark, repartitioned_db))
        ) == set(collect_tuples(models.member_segments(spark, odd)))
