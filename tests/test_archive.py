"""Tests that archiving, which moves most of the loan history, avoids unnecessary shuffles and rewrites."""

from pyspark.sql.functions import col, lit, when, xxhash64

from lendlake import Library, open_library, plans
from lendlake.sources.table import Table
from tests.support.spark import get_shuffle_write_bytes, collect_tuples


def test_archiving_shuffles_history_only_once(cluster, branch, tmp_path):
    branch_db = open_library(cluster, branch)
    ids_df = cluster.range(20_000).select(xxhash64("id").alias("id"))
    loans_df = ids_df.withColumn(
        "actualreturndate", lit("2024-01-01").cast("timestamp_ntz")
    )
    bills_df = cluster.range(2000).select(
        col("id").alias("paymentid"), xxhash64("id").alias("borrowingid")
    )
    db = Library.from_frames(
        cluster,
        borrows=loans_df.unionByName(
            branch_db.borrows.limit(0), allowMissingColumns=True
        ),
        payments=bills_df.withColumn("status", lit(1)).unionByName(
            branch_db.payments.limit(0), allowMissingColumns=True
        ),
    )
    bytes_before = get_shuffle_write_bytes(cluster)
    for df in (db.borrows, db.payments):
        df.repartition(3).write.format("noop").mode("append").save()
    single_shuffle_bytes = get_shuffle_write_bytes(cluster) - bytes_before

    totals = collect_tuples(
        plans.archive_settled_loans(cluster, db, tmp_path),
        "table_name",
        "store",
        "row_count",
    )
    assert [count for *_, count in sorted(totals)] == [20_000, 0, 2000, 0]
    assert (
        get_shuffle_write_bytes(cluster) - bytes_before - single_shuffle_bytes
        < 2 * single_shuffle_bytes
    )


def test_split_rewrites_only_files_with_removed_rows(spark, tmp_path):
    paths = tuple(f"file:{tmp_path}/part {index}" for index in range(3))
    for path, ids in zip(paths, ([1, 2, 3, None], [5, 7], [10]), strict=True):
        spark.createDataFrame(zip(ids), "id bigint").coalesce(1).write.parquet(path)
    table = Table(spark.read.parquet(*paths), paths)

    def split_even_ids(candidate_filter):
        return table.split(
            candidate_filter,
            lambda df: df.withColumn("_leaves", when(col("id") % 2 == 0, True)),
        )

    remaining_table, removed_df = split_even_ids(col("id") < 10)
    assert collect_tuples(removed_df, "id") == [(2,)]
    assert sorted(collect_tuples(remaining_table.stored)) == [(5,), (7,), (10,)]
    written_df = spark.read.parquet(*remaining_table.write_changes(f"{tmp_path}/rest"))
    assert collect_tuples(written_df.orderBy("id")) == [
        (None,),
        (1,),
        (3,),
        (5,),
        (7,),
        (10,),
    ]
    assert split_even_ids(col("id") == 5)[0] is table
