"""Tests for language identification: held-out accuracy, error-correcting codewords and decoding."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lpad

from lendlake.llm import identify_languages, jobs, train_language_model
from lendlake.llm.language import LanguageModel, build_codewords, decode
from lendlake.llm.sampling import sample_balanced_rows, collect_sampled_texts
from tests.llm.support import (
    SYLLABLES,
    values_by_doc_id,
    corpus,
    random_text,
    read_sample_rows,
)
from tests.support.spark import collect_dicts

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 60, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 10)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "12 34", "digits"),
        (2, "no label", None),
        rows[0],
    ]
    return train_language_model(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
    )


def test_predicts_language_of_held_out_documents(spark, export):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(export("sf0.01"), "documents")
    }
    predictions = collect_dicts(jobs.document_languages(spark, export("sf0.01")))
    held_out_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert len(held_out_correct) > 300 and np.mean(held_out_correct) > 0.98


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        corpus(spark, [None, "", " 12 !? ", random_text(99, 3, "cc").upper()]), model
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert values_by_doc_id(predictions, "lang_pred") == ["und", "und", "und", "cc"]
    assert values_by_doc_id(predictions, "ambiguous") == [True, True, True, False]


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = random_text(1, 2000, "aa") + " " + random_text(2, 200_000, "bb")
    assert values_by_doc_id(
        identify_languages(corpus(spark, [text]), model), "lang_pred"
    ) == ["bb"]


def test_unknown_script_is_ambiguous(spark, model):
    assert values_by_doc_id(
        identify_languages(corpus(spark, ["あいうえおかきくけこ"]), model), "ambiguous"
    ) == [True]


@pytest.mark.parametrize(
    ("labels", "expected"), [([None, None], "und"), (["aa", None], "aa")]
)
def test_model_trained_on_zero_or_one_language(spark, labels, expected):
    documents = spark.createDataFrame(
        [(doc_id, "some text", lang) for doc_id, lang in enumerate(labels)],
        LABELLED_SCHEMA,
    )
    assert (
        values_by_doc_id(
            identify_languages(documents, train_language_model(documents)), "lang_pred"
        )
        == [expected] * 2
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages, np.random.default_rng(0))
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codewords) for b in codewords[:i]
    )
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert min_distance >= 4
    assert decode(model, margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[-3.0, 2.0]])
    assert (
        decode(
            LanguageModel([], codewords, None, np.full((2, 2), 0.5)), margins
        ).argmax()
        == 1
    )
    assert (
        decode(
            LanguageModel([], codewords, None, np.array([[0.1, 0.9]] * 2)), margins
        ).argmax()
        == 0
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        lpad("id", 10, "x").alias("text"), (col("id") < 20).alias("label")
    )
    samples = [
        collect_sampled_texts(
            sample_balanced_rows(df.repartition(num_partitions), 100, 0), 100, 10**6
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0].equals(samples[1]) and 70 < samples[0].num_rows <= 100
    assert sum(samples[0]["label"].to_pylist()) == 20
    assert (
        collect_sampled_texts(sample_balanced_rows(df, 100, 0), 100, 95).num_rows == 10
    )
