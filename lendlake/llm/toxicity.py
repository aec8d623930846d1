"""Score texts for toxicity with a small recurrent network over sliding windows.

Each word is represented by a word embedding concatenated with its pooled character n-gram embeddings, which covers
unseen spellings and inflections. A bidirectional gated recurrent network with attention pooling scores overlapping
windows of words (``kernels/recurrent.py``), and a text's score is the maximum over its windows. Labels apply to whole
texts, so training uses the same rule and backpropagates through the highest-scoring window.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lendlake.llm.kernels.recurrent import Weights, forward, init_weights, sigmoid
from lendlake.llm.kernels.texts import (
    SPACE,
    iter_text_chunks,
    hash_ngrams,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    split_words,
    segment_sum,
)
from lendlake.llm.sampling import sample_balanced_rows, collect_sampled_texts
from lendlake.llm.tables import map_text_chunks

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

# Words and character n-grams are each hashed into this many embedding buckets, which fixes the model size at 17 MB.
_HASH_BUCKETS = 1 << 18
_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 12
_NGRAM_CHARS = (4, 7)
_WINDOW_BATCH_SIZE = 256

_BATCH_TEXTS = 32
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.1
# Prior log-odds against a feature indicating toxicity; the evidence from its counts must outweigh this.
_SHRINKAGE = 7.0


class ToxicityModel(NamedTuple):
    """The embedding table ``vectors`` (words first, then character n-grams) and the ``network`` weights."""

    vectors: np.ndarray
    network: Weights


class _EncodedTexts(NamedTuple):
    """Tokenized texts. ``words`` holds vocabulary ids; each vocabulary word has a hash bucket and a bag of n-grams."""

    words: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 20_000_000,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``toxic`` column of ``labels``, sampling at most ``max_rows`` documents and about ``max_bytes``.

    Classes 0 and 1 are weighted equally. Documents with any other label, no id or no words are ignored, and
    duplicates count once. If only one class remains the model predicts it for every text; if none, it predicts 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    # Broadcast the sampled ids (at most ``max_rows``) to avoid shuffling the texts for the label join.
    labeled_df = documents.select("doc_id", "text").join(
        broadcast(sample_balanced_rows(valid_labels, max_rows, seed)), "doc_id"
    )
    sample = collect_sampled_texts(labeled_df, max_rows, max_bytes)
    return _fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        steps,
        np.random.default_rng(seed),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1: the maximum score over all windows of ``text``. Requires no shuffle.

    Texts that are null or have no words score 0. All rows are kept, including duplicates, and an existing
    ``toxicity`` column is overwritten.
    """
    return documents.withColumn(
        "toxicity",
        map_text_chunks(partial(_score_texts, model), "double", chunk_bytes=1 << 20),
    )


def build_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and start offset. A text's last window is end-aligned to cover every word."""
    sizes = np.diff(offsets)
    max_starts = np.maximum(sizes - WINDOW_WORDS, 0)
    window_counts = (-(-max_starts // WINDOW_STRIDE) + 1) * (sizes > 0)
    text_ids = sizes_to_segment_ids(window_counts)
    return text_ids, offsets[text_ids] + np.minimum(
        WINDOW_STRIDE * concat_ranges(0, window_counts), max_starts[text_ids]
    )


def _score_texts(model: ToxicityModel, chunk: pa.Array) -> pa.Array:
    texts = _encode(chunk)
    text_ids, _, logits = _find_top_scoring_windows(
        model.network, texts, _embed_words(model.vectors, texts)
    )
    scores = np.zeros(len(chunk))
    scores[text_ids] = sigmoid(logits.astype(float))
    return pa.array(scores)


def _encode(texts: pa.Array) -> _EncodedTexts:
    words = split_words(texts)
    hashes, word_ids = np.unique(words.hashes, return_inverse=True)
    occurrence_idx = np.empty(len(hashes), int)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    # Pad each distinct word with a space on both sides, so that n-grams capture word boundaries.
    sizes = words.ends[occurrence_idx] - words.starts[occurrence_idx] + 2
    chars, offsets = words.points[
        concat_ranges(words.starts[occurrence_idx] - 1, sizes)
    ], sizes_to_offsets(sizes)
    chars[offsets[:-1]] = chars[offsets[1:] - 1] = SPACE
    chars = np.pad(chars, (0, max(_NGRAM_CHARS)))
    ngrams = np.stack(
        [hash_ngrams(chars, length)[: offsets[-1]] for length in _NGRAM_CHARS], axis=1
    )
    ngrams = (
        ngrams[concat_ranges(-sizes, sizes)[:, None] + _NGRAM_CHARS <= 0]
        % _HASH_BUCKETS
        + _HASH_BUCKETS
    )
    ngram_counts = np.maximum(sizes[:, None] + 1 - _NGRAM_CHARS, 0).sum(axis=1)
    return _EncodedTexts(
        word_ids,
        words.offsets,
        (hashes % _HASH_BUCKETS).astype(int),
        ngrams.astype(int),
        ngram_counts,
    )


def _embed_words(embeddings: np.ndarray, texts: _EncodedTexts) -> np.ndarray:
    """Return one embedding per distinct word, plus a final row of zeros for padding short windows."""
    pooled_ngrams = segment_sum(
        embeddings.take(texts.grams, axis=0), texts.gram_counts
    ) * _pooling_weights(texts)
    return np.pad(
        np.hstack([embeddings.take(texts.buckets, axis=0), pooled_ngrams]),
        ((0, 1), (0, 0)),
    )


def _pooling_weights(texts: _EncodedTexts) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(texts.gram_counts, 1), dtype=np.float32)[:, None]


def _get_window_word_ids(
    texts: _EncodedTexts, text_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the word id at each time step of each window, or -1 past the end of the text."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return np.where(
        positions < texts.offsets[text_ids + 1],
        texts.words.take(positions, mode="clip"),
        -1,
    )


def _find_top_scoring_windows(
    network: Weights, texts: _EncodedTexts, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and logit of the highest-scoring window of each text that has words."""
    text_ids, starts = build_windows(texts.offsets)
    logits = np.empty(len(text_ids), np.float32)
    for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        word_ids = _get_window_word_ids(texts, text_ids[batch], starts[batch])
        logits[batch], _ = forward(
            network, inputs.take(word_ids, axis=0), word_ids >= 0
        )
    top_idx = np.lexsort((-logits, text_ids))[np.diff(text_ids, prepend=-1) != 0]
    return text_ids[top_idx], starts[top_idx], logits[top_idx]


def _fit(
    texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> ToxicityModel:
    """Train the network with Adam and the embeddings with sparse AdaGrad. Both learning rates decay towards the end."""
    model = ToxicityModel(
        _init_embeddings(texts, labels),
        init_weights(2 * _EMBEDDING_DIM, _HIDDEN_SIZE, rng),
    )
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in model.network.items()
    }
    squared_grad_sums = np.full((len(model.vectors), 1), 0.01, np.float32)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for step in range(1, steps + 1 if class_indices else 0):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
        )
        d_network, active_rows, d_embeddings = _compute_gradients(
            model, _encode(texts.take(batch)), labels[batch]
        )
        lr_scale = min(2 * (1 - step / (steps + 1)), 1)
        for name, gradient in d_network.items():
            model.network[name] -= (
                lr_scale * _LEARNING_RATE * _adam_step(moments[name], gradient, step)
            )
        squared_grad_sums[active_rows] += (d_embeddings**2).sum(axis=1, keepdims=True)
        model.vectors[active_rows] -= (
            lr_scale
            * _EMBEDDING_LEARNING_RATE
            * d_embeddings
            / np.sqrt(squared_grad_sums[active_rows])
        )
    return model


def _init_embeddings(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Initialize each embedding's first component to its feature's confidence-weighted toxic-to-clean log rate ratio.

    This lets training select the relevant windows from the first step, instead of overfitting to arbitrary ones.
    """
    embeddings = np.zeros((2 * _HASH_BUCKETS, _EMBEDDING_DIM), np.float32)
    class_sizes = np.bincount(labels, minlength=2)
    if class_sizes.all():
        clean_counts, toxic_counts = (
            _count_document_frequencies(texts.filter(labels == label))
            for label in (0, 1)
        )
        toxic_rate = (toxic_counts + 0.5) / class_sizes[1]
        clean_rate = (clean_counts + 0.5) / class_sizes[0]
        pooled_rate = np.maximum(toxic_counts + clean_counts, 1) / class_sizes.sum()
        log_likelihood_ratio = sum(
            counts * np.log(np.maximum(counts, 1) / size / pooled_rate)
            for counts, size in zip((clean_counts, toxic_counts), class_sizes)
        )
        embeddings[:, 0] = (
            sigmoid(log_likelihood_ratio - _SHRINKAGE)
            * np.maximum(np.log(toxic_rate / clean_rate), 0)
            / 2
        )
    return embeddings


def _count_document_frequencies(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(2 * _HASH_BUCKETS, int)
    for encoded in map(_encode, iter_text_chunks(texts, 1 << 20)):
        text_keys = sizes_to_segment_ids(np.diff(encoded.offsets)) * 2 * _HASH_BUCKETS
        ngram_counts = encoded.gram_counts[encoded.words]
        ngrams = encoded.grams[
            concat_ranges(
                sizes_to_offsets(encoded.gram_counts)[encoded.words], ngram_counts
            )
        ]
        pairs = np.sort(
            np.concatenate(
                [
                    text_keys + encoded.buckets[encoded.words],
                    text_keys.repeat(ngram_counts) + ngrams,
                ]
            )
        )
        counts += np.bincount(
            pairs[np.diff(pairs, prepend=-1) != 0] % (2 * _HASH_BUCKETS),
            minlength=len(counts),
        )
    return counts


def _compute_gradients(
    model: ToxicityModel, texts: _EncodedTexts, labels: np.ndarray
) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Return network gradients, active embedding rows and their gradients for the top windows' cross-entropy loss."""
    inputs = _embed_words(model.vectors, texts)
    text_ids, starts, _ = _find_top_scoring_windows(model.network, texts, inputs)
    word_ids = _get_window_word_ids(texts, text_ids, starts)
    logits, backward = forward(model.network, inputs[word_ids], word_ids >= 0)
    d_network, d_steps = backward(
        ((sigmoid(logits) - labels[text_ids]) / len(labels)).astype(np.float32)
    )

    d_inputs = np.zeros_like(inputs)
    np.add.at(d_inputs, word_ids, d_steps)
    d_words, d_pooled_ngrams = np.hsplit(d_inputs[:-1], 2)
    active_words = np.unique(word_ids[word_ids >= 0])
    ngram_counts = texts.gram_counts[active_words]
    rows = np.concatenate(
        [
            texts.buckets[active_words],
            texts.grams[
                concat_ranges(
                    sizes_to_offsets(texts.gram_counts)[active_words], ngram_counts
                )
            ],
        ]
    )
    d_rows = np.concatenate(
        [
            d_words[active_words],
            (d_pooled_ngrams * _pooling_weights(texts))[active_words].repeat(
                ngram_counts, axis=0
            ),
        ]
    )
    active_rows, row_counts = np.unique(rows, return_counts=True)
    return (
        d_network,
        active_rows,
        segment_sum(d_rows[np.argsort(rows, kind="stable")], row_counts),
    )


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update ``moments`` in place and return the bias-corrected Adam update to subtract (Kingma and Ba, 2015)."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    )
