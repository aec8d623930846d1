"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword, and each bit is predicted by its own logistic classifier on character n-grams
(Dietterich and Bakiri, JAIR 1995). A text is assigned to the codeword nearest to the classifiers' margins. The
distance is the classifier loss, weighted by each bit's accuracy for that language (Escalera, Pujol and Radeva,
TPAMI 2010), so decoding tolerates a few misclassified bits.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlake.llm.kernels.texts import (
    hash_ngrams,
    to_lowercase_code_points,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from lendlake.llm.sampling import sample_balanced_rows, collect_sampled_texts
from lendlake.llm.tables import map_text_chunks, with_struct_fields

UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 16
# Added to the squared norm of a text's features, so that very short texts cannot produce large margins.
_NORM_FLOOR = 16.0
_PASSAGE_CHARS = (4, 2048)
_BATCH_PASSAGES = 128
_LEARNING_RATE = 0.5


class LanguageModel(NamedTuple):
    """Trained ECOC model. ``code`` has one row of +1/-1 bits per language, and ``weights`` takes 1 MB per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray


class _NgramFeatures(NamedTuple):
    """Sparse features for one n-gram length: the number of distinct buckets per text, the buckets and their values."""

    sizes: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def train_language_model(
    documents: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 20_000_000,
    steps_per_language: int = 100,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``lang`` labels of a sample of at most ``max_rows`` documents and about ``max_bytes``.

    The classifiers are trained on passages of varying length so that they also handle short texts. Documents with no
    label or no letters are ignored, and duplicates count once. If no documents remain, the model has no languages.
    """
    labelled_df = documents.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    )
    sample = collect_sampled_texts(
        sample_balanced_rows(labelled_df, max_rows, seed), max_rows, max_bytes
    )
    sample = sample.filter(_has_letter(sample["text"]))
    languages, label_counts = np.unique(
        np.array(sample["label"].to_pylist(), object), return_counts=True
    )
    rng = np.random.default_rng(seed)
    codebook = build_codewords(len(languages), rng)
    weights = np.zeros(
        (len(_NGRAM_LENGTHS), 1 << _BUCKET_BITS, codebook.shape[1]), np.float32
    )
    correct_counts = np.ones(codebook.shape)
    if len(languages) > 1:
        batches = _iter_training_batches(
            sample["text"].combine_chunks(), label_counts, rng
        )
        _fit(weights, codebook, islice(batches, steps_per_language * len(languages)))
        for labels, features in islice(batches, 2 * len(languages)):
            np.add.at(
                correct_counts,
                labels,
                _compute_margins(weights, features) * codebook[labels] > 0,
            )
    return LanguageModel(
        languages.tolist(),
        codebook,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    Predictions use only the full ``text`` column and require no shuffle. A prediction is ambiguous if its score
    exceeds the runner-up's by less than ``min_lead``; ties are broken alphabetically. Null texts, texts with no
    letters and all texts under a model with no languages are labelled 'und', scored 0 and marked ambiguous. All rows
    are preserved, including duplicates, and existing columns with the same names are overwritten.
    """
    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_struct_fields(
        documents, map_text_chunks(partial(_predict_languages, model, min_lead), schema)
    )


def build_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build one codeword per language: an exhaustive code for up to six, otherwise the best of 100 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_bits = np.resize([[1], [-1]], (num_languages, 1)).repeat(
        math.ceil(10 * math.log2(num_languages)), axis=1
    )
    candidates = (rng.permuted(balanced_bits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Return language probabilities for each row of ``margins``. A lower weighted loss gives a higher probability."""
    positive_weights = model.loss_weights * (model.code > 0)
    negative_weights = model.loss_weights * (model.code < 0)
    distances = (
        np.logaddexp(0, -margins) @ positive_weights.T
        + np.logaddexp(0, margins) @ negative_weights.T
    )
    # Two codewords differ in half their bits, so twice the difference in distance is the mean log-odds of those bits.
    odds = np.exp(
        -2 * (distances - distances.min(axis=1, keepdims=True, initial=np.inf))
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _predict_languages(
    model: LanguageModel, min_lead: float, texts: pa.Array
) -> pa.Array:
    probabilities = decode(
        model,
        _compute_margins(
            model.weights, _extract_features(*to_lowercase_code_points(texts))
        ),
    )
    probabilities *= _has_letter(texts).to_numpy(zero_copy_only=False)[:, None]
    # Prepend two zero columns as fallbacks: the stable sort ranks them ahead of any zero-probability language.
    probabilities = np.pad(probabilities, ((0, 0), (2, 0)))
    best_idx, runner_up_idx = np.argsort(-probabilities, axis=1, kind="stable")[:, :2].T
    score, runner_up_score = (
        probabilities[np.arange(len(texts)), idx] for idx in (best_idx, runner_up_idx)
    )
    language = pa.array([UNDETERMINED, None, *model.languages]).take(best_idx)
    runner_up = pa.array([None, None, *model.languages], pa.string()).take(
        runner_up_idx
    )
    return pa.StructArray.from_arrays(
        [
            language,
            score,
            runner_up,
            (score - runner_up_score < min_lead) | (score == 0),
        ],
        ["lang_pred", "score", "runner_up", "ambiguous"],
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _extract_features(
    code_points: np.ndarray, offsets: np.ndarray
) -> list[_NgramFeatures]:
    """Return each text's hashed n-gram counts, normalized to approximately unit L2 norm."""
    num_texts = len(offsets) - 1
    text_ids = np.repeat(np.arange(num_texts, dtype=np.uint32), np.diff(offsets))
    features = []
    for length in _NGRAM_LENGTHS:
        buckets = hash_ngrams(code_points, length) >> (32 - _BUCKET_BITS)
        start_text_ids = text_ids[: len(buckets)]
        keys = (start_text_ids << _BUCKET_BITS | buckets)[
            start_text_ids == text_ids[length - 1 :]
        ]
        keys, counts = np.unique(keys, return_counts=True)
        sizes = np.bincount(keys >> _BUCKET_BITS, minlength=num_texts)
        features.append(
            _NgramFeatures(sizes, keys % (1 << _BUCKET_BITS), counts.astype(np.float32))
        )
    norms = np.sqrt(
        _NORM_FLOOR
        + sum(segment_sum(ngrams.values**2, ngrams.sizes) for ngrams in features)
    )
    return [
        ngrams._replace(values=ngrams.values / norms.repeat(ngrams.sizes))
        for ngrams in features
    ]


def _compute_margins(weights: np.ndarray, features: list[_NgramFeatures]) -> np.ndarray:
    return sum(
        segment_sum(
            weight_table.take(ngrams.buckets, axis=0) * ngrams.values[:, None],
            ngrams.sizes,
        )
        for weight_table, ngrams in zip(weights, features, strict=True)
    )


def _iter_training_batches(
    texts: pa.Array, label_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield (labels, features) batches indefinitely. ``texts`` must be sorted by language, as in ``label_counts``."""
    while True:
        labels = rng.integers(len(label_counts), size=_BATCH_PASSAGES)
        code_points, offsets = to_lowercase_code_points(
            texts.take(
                sizes_to_offsets(label_counts)[labels]
                + rng.integers(label_counts[labels])
            )
        )
        target_lengths = np.exp(
            rng.uniform(*np.log(_PASSAGE_CHARS), _BATCH_PASSAGES)
        ).astype(int)
        lengths = np.minimum(target_lengths, np.diff(offsets))
        starts = offsets[:-1] + rng.integers(np.diff(offsets) - lengths + 1)
        yield labels, _extract_features(
            code_points[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
        )


def _fit(weights: np.ndarray, codebook: np.ndarray, batches: Iterator[tuple]) -> None:
    """Minimize each bit's logistic loss with AdaGrad, updating ``weights`` in place. Bits share only their features."""
    squared_gradient_sums = np.full_like(weights, 1e-3)
    for labels, features in batches:
        errors = (
            (np.tanh(_compute_margins(weights, features) / 2) - codebook[labels]) / 2
        ).astype(np.float32)
        for weight_table, accumulator, ngrams in zip(
            weights, squared_gradient_sums, features, strict=True
        ):
            order = np.argsort(ngrams.buckets, kind="stable")
            active_buckets, bucket_counts = np.unique(
                ngrams.buckets, return_counts=True
            )
            gradient = segment_sum(
                errors[sizes_to_segment_ids(ngrams.sizes)[order]]
                * ngrams.values[order, None],
                bucket_counts,
            )
            accumulator[active_buckets] += gradient**2
            weight_table[active_buckets] -= (
                _LEARNING_RATE * gradient / np.sqrt(accumulator[active_buckets])
            )
