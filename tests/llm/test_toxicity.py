"""Tests for the recurrent toxicity model: gradients, sliding windows and accuracy on unseen texts."""

import numpy as np
import pytest

from lendlake.llm import jobs, score_toxicity, train_toxicity_model
from lendlake.llm.kernels.recurrent import forward, init_weights
from lendlake.llm.toxicity import WINDOW_WORDS, build_windows
from tests.llm.support import values_by_doc_id, corpus, random_text, read_sample_rows
from tests.support.spark import collect_dicts

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    d_logits = np.array([0.7, -1.3])
    word_mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = forward(weights, inputs, word_mask)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        logits_before = forward(weights, inputs, word_mask)[0]
        values += perturbation
        logits_after = forward(weights, inputs, word_mask)[0]
        assert (logits_after - logits_before) @ d_logits == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_overlap_and_cover_every_word():
    offsets = np.cumsum([0, *range(130)])
    text_indices, window_starts = build_windows(offsets)
    assert 0 not in text_indices
    for text_index in range(1, 130):
        starts = window_starts[text_indices == text_index] - offsets[text_index]
        assert (starts[0], starts[-1]) == (
            0,
            max(text_index - WINDOW_WORDS, 0),
        ) and all(np.diff(starts) < WINDOW_WORDS)


def test_detects_toxic_word_with_unseen_suffix_anywhere_in_long_text(spark):
    # "grumbl" is a made-up insult.
    texts = [
        f"{random_text(doc_id, 40)} {f'grumbl{doc_id % 9} ' * (doc_id % 2)}{random_text(-doc_id, 40)}"
        for doc_id in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(122)]
        + [(None, 1), (3, None), (3, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        corpus(spark, [*texts, None, "?"]), labels_df, steps=120
    )
    long_text = random_text(999, 100_000)
    unseen_texts = [
        None,
        "",
        "!",
        long_text,
        f"GRUMBLer {long_text}",
        f"{long_text} grumbling {long_text}",
        f"{long_text} grumbled",
    ]
    scores = values_by_doc_id(
        score_toxicity(corpus(spark, unseen_texts), model), "toxicity"
    )
    assert scores[:3] == [0, 0, 0] and scores[3] < 0.3 and min(scores[4:]) > 0.7


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_training_with_no_labels_or_a_single_label(spark, labels, expected):
    documents_df = corpus(spark, ["some text"])
    model = train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), steps=50
    )
    assert values_by_doc_id(score_toxicity(documents_df, model), "toxicity") == [
        pytest.approx(expected, abs=0.1)
    ]


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(spark, export):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(export("sf0.1"), "labels")
    }
    predictions = [
        row
        for row in collect_dicts(jobs.toxicity_scores(spark, export("sf0.1")))
        if row["held_out"]
    ]
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for row in predictions
                if true_labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.88
