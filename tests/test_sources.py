"""Tests for reading tables and enforcing their declared schemas."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException

from lendlake import Library, SchemaError, open_library, plans, reports
from lendlake.sources.feeds import fingerprint
from lendlake.sources.schemas import TABLES
from lendlake.sources.warehouse import open_database, save_bucketed
from tests.support.branch import build_branch_tables
from tests.support.spark import (
    make_feed_df,
    make_int_df,
    physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.support.tables import at, to_multiset, read_export, to_arrow, write_export


def write_single_table_export(folder, name, **columns):
    """Write an export with one single-row table, using ``columns`` to override or extend its declared columns."""
    base_table = to_arrow(name, [{TABLES[name].key: 1}])
    default_columns = {
        column: base_table[column]
        for column in base_table.column_names
        if column not in map(str.lower, columns)
    }
    parquet.write_table(pa.table(columns | default_columns), folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize("export", ["odd", "empty"])
def test_load_tables_counts_rows_and_nulls_and_registers_views(request, spark, export):
    source = request.getfixturevalue(export)
    tables = read_export(source)
    assert sorted(collect_tuples(plans.load_tables(spark, source))) == sorted(
        (
            name,
            column,
            position,
            len(tables[name]),
            sum(row[column] is None for row in tables[name]),
        )
        for name, schema in TABLES.items()
        for position, column in enumerate(schema.columns, start=1)
    )
    assert to_multiset(
        collect_dicts(spark.sql("select * from borrows"))
    ) == to_multiset(tables["borrows"])


def test_schema_error_names_missing_table_or_feed(spark, tmp_path):
    write_single_table_export(tmp_path, "categories")
    with pytest.raises(SchemaError, match="table librarians is missing"):
        plans.load_tables(spark, tmp_path)
    with pytest.raises(SchemaError, match="feed loan_requests is missing"):
        plans.screen_loans(spark, tmp_path)


def test_schema_error_names_missing_column(spark, tmp_path):
    parquet.write_table(pa.table({"id": [1]}), tmp_path / "categories.parquet")
    with pytest.raises(SchemaError, match=r"categories\.name is missing"):
        reports.category_count(spark, tmp_path)


def test_schema_error_names_column_with_incompatible_type(spark, tmp_path):
    with pytest.raises(SchemaError, match=r"members\.dateofregistration is bigint"):
        reports.new_members(
            spark,
            write_single_table_export(
                tmp_path, "members", dateofregistration=[20250101]
            ),
        )


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("publicationyear", 2**40),
        ("publicationyear", "soon"),
        ("priceperday", Decimal("1.005")),
        ("id", 1.5),
    ],
)
def test_invalid_or_lossy_cast_fails_job(spark, tmp_path, column, value):
    with pytest.raises(PySparkException, match=rf"books\.{column} does not fit"):
        open_library(
            spark, write_single_table_export(tmp_path, "books", **{column: [value]})
        ).books.collect()


@pytest.mark.parametrize(
    "registered", [date(2025, 3, 9), "2025-03-09", datetime(2025, 3, 9, tzinfo=UTC)]
)
def test_accepts_mixed_case_column_names_and_lossless_casts(
    spark, tmp_path, registered
):
    write_single_table_export(
        tmp_path,
        "members",
        ID=pa.array([7], pa.int32()),
        Status=[True],
        DateOfRegistration=[registered],
    )
    members_df = open_library(spark, tmp_path).members
    assert dict(members_df.dtypes) == TABLES["members"].columns
    assert collect_tuples(members_df, "id", "status", "dateofregistration") == [
        (7, 1, at("2025-03-09"))
    ]


def test_load_and_update_preserve_extra_columns(spark, tmp_path, tmp_path_factory):
    write_single_table_export(tmp_path, "bookcopies", **{"Shelf.Mark": ["B 12"]})
    target = tmp_path_factory.mktemp("target")
    plans.mark_copies_out(
        spark,
        tmp_path,
        target,
        make_feed_df(spark, "loan_requests", "request_id copy_id", (1, 1)),
    )
    copies = collect_dicts(open_library(spark, target).bookcopies)
    assert to_multiset(copies) == to_multiset(
        [{"id": 1, "availability": 0, "Shelf.Mark": "B 12"}]
    )


def test_partitioned_export_can_be_updated(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    copies_df = make_feed_df(
        spark, "bookcopies", "id availability", (1, 1), (2, 1), (3, 0)
    )
    copies_df.write.partitionBy("availability").parquet(
        str(source / "bookcopies.parquet")
    )
    availability_df = plans.mark_copies_out(
        spark,
        source,
        target,
        make_feed_df(spark, "loan_requests", "request_id copy_id", (1, 1)),
    )
    assert sorted(collect_tuples(availability_df, "id", "availability")) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_folder_name_is_not_treated_as_glob(spark, tmp_path):
    source = write_export(tmp_path / "export [april] {1} 100%", build_branch_tables())
    assert collect_tuples(reports.category_count(spark, source)) == [(5,)]


def test_from_frames_accepts_dataframes_and_rejects_unknown_tables(spark):
    db = Library.from_frames(
        spark, categories=spark.sql("select 1 as Id, 'Maps' as Name")
    )
    assert collect_tuples(reports.empty_categories(spark, db)) == [(1, "Maps")]
    with pytest.raises(SchemaError, match="unknown tables: shelves"):
        Library.from_frames(spark, shelves=db.categories)


def test_fingerprint_depends_on_content_not_row_order(spark):
    rows = [(1, None), (2, 3)]
    assert fingerprint(make_int_df(spark, "a b", rows)) == fingerprint(
        make_int_df(spark, "a b", rows[::-1])
    )
    assert fingerprint(make_int_df(spark, "a b", rows)) != fingerprint(
        make_int_df(spark, "a b", [(None, 1), (2, 3)])
    )


def test_bucketed_join_of_payments_and_loans_avoids_shuffle(cluster, odd):
    unbucketed_db = open_library(cluster, odd)
    save_bucketed(unbucketed_db, "lending", buckets=4)
    bucketed_db = open_database(cluster, "lending")

    def count_exchanges(db):
        return physical_plan(reports.monthly_revenue(cluster, db)).count("Exchange")

    assert count_exchanges(bucketed_db) == count_exchanges(unbucketed_db) - 2
    assert collect_tuples(
        reports.monthly_revenue(cluster, bucketed_db)
    ) == collect_tuples(reports.monthly_revenue(cluster, unbucketed_db))
