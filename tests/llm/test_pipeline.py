"""Tests for every operator and pipeline stage on edge-case data, including each stage's output in sequence."""

from collections import Counter

import pytest

import corpus_pipeline
from lendlake import llm
from lendlake.sources.scratch import stage
from tests.llm.support import CLASHING_NAMES, random_text, with_clashing_columns
from tests.support.spark import collect_dicts, list_scratch_entries, collect_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
QUESTION = random_text(500, 30)
CLEAN_DOCS = [
    (doc_id, random_text(doc_id, 300, lang), lang, f"src{doc_id}")
    for doc_id, lang in enumerate(["aa", "bb"] * 10)
]
UNLABELLED_DOC = (None, random_text(50, 50_000), None, None)
UNREADABLE_DOCS = [
    (30, None, "aa", "src1"),
    (31, "", None, None),
    (32, "1 2 3", "bb", "src1"),
]
DUPLICATE_DOCS = [CLEAN_DOCS[0], (40, CLEAN_DOCS[1][1].upper(), "bb", "src2")]
CONTAMINATED_DOC = (41, f"{random_text(60, 100)} {QUESTION}", "aa", "src3")
EDGE_CASE_DOCS = [
    *CLEAN_DOCS,
    UNLABELLED_DOC,
    *UNREADABLE_DOCS,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
]

OPERATORS = {
    "score": lambda df: llm.identify_languages(
        df, llm.train_language_model(df, steps_per_language=2)
    ),
    "leaks": lambda df: llm.find_leaks(
        df, df.withColumnRenamed("doc_id", "item_id").filter("item_id = 41")
    ),
    "kept": llm.remove_repeats,
    "notices": llm.scan_licenses,
    "toxicity": lambda df: llm.score_toxicity(
        df,
        llm.train_toxicity_model(
            df, df.selectExpr("*", "doc_id % 2 as toxic"), steps=2
        ),
    ),
    "shard": lambda df: llm.assign_shards(df, 3),
    "epoch": lambda df: llm.mix(df, [llm.Level("label")], max_epochs=1),
}


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, result, rows):
    actual = OPERATORS[result](
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )
    assert actual.columns.count(result) == 1
    actual = collect_dicts(actual)
    assert Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in actual
    ) == Counter(rows)
    assert all(
        (row[name] == name) == (name != result)
        for row in actual
        for name in CLASHING_NAMES
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_removes_expected_documents(spark, folder):
    docs = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_DOCS, DOCUMENTS_SCHEMA)
    )
    columns, docs_by_stage = docs.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, folder))
        docs_by_stage[name] = Counter(collect_tuples(docs, "doc_id", "lang"))

    clean = Counter([(None, "aa"), *((row[0], row[2]) for row in CLEAN_DOCS)])
    assert docs_by_stage["language_id"] == clean + Counter(
        [(0, "aa"), (40, "bb"), (41, "aa")]
    )
    assert docs_by_stage["simhash_near_dedup"] == clean + Counter([(41, "aa")])
    assert docs_by_stage["decontamination"] == clean
    assert (
        docs_by_stage["mixing"].keys() <= clean.keys()
        and docs_by_stage["mixing"] != clean
    )
    assert docs_by_stage["sharding"] == docs_by_stage["mixing"]
    assert sorted(collect_tuples(docs, "slot", "shard")) == [
        divmod(pos, 40) for pos in range(docs_by_stage["mixing"].total())
    ]


def test_run_leaves_only_final_output_in_scratch_directory(spark, folder):
    spark.createDataFrame(EDGE_CASE_DOCS, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    scratch_before = list_scratch_entries(spark)
    sharded = corpus_pipeline.run(spark, folder)
    assert len(list_scratch_entries(spark) - scratch_before) == 1
    assert (
        set()
        < set(collect_tuples(sharded, "doc_id", "text"))
        <= {row[:2] for row in [*CLEAN_DOCS, UNLABELLED_DOC]}
    )
    assert spark.read.parquet(str(folder / "documents.parquet")).count() == len(
        EDGE_CASE_DOCS
    )


def test_empty_corpus_produces_no_shards(spark, folder):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    sharded = corpus_pipeline.run(spark, folder)
    assert sharded.columns[-2:] == ["shard", "slot"] and sharded.count() == 0
