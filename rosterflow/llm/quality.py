"""A quality classifier using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed feature, and ordered thresholds split the score into grades:

    P(grade >= k) = sigmoid(weights . features - threshold[k])

The features are word prefixes, word shapes with adjacent punctuation, and shape bigrams with a
repeated-word flag. Each feature's value is ``sqrt(count / word_count)``, which normalises for text
length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.batches import with_batch_columns
from rosterflow.llm.fitting import (
    SparseMatrix,
    bounded_sample,
    collect_features,
    join_labels,
    minimize,
    sigmoid,
)
from rosterflow.llm.word_shapes import Words

BUCKET_BITS = 17
HASH_MULTIPLIER = 0x5851F42D4C957F2D
STEM_CHARACTERS = 5
L2_PENALTY = 0.02


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, a threshold per adjacent pair, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseMatrix) -> np.ndarray:
        """Return the tail probability ``P(grade >= k)`` for each text and each grade ``k``."""
        return sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_texts: int = 10_000,
    max_bytes: int = 24 << 20,
) -> OrdinalModel:
    """Train a model on documents with an integer grade in ``ratings`` (``doc_id``, ``grade``).

    Uses at most ``max_texts`` distinct texts totalling at most ``max_bytes``. Null grades are
    ignored, and a document with several grades takes the highest. If the sample has only one
    distinct grade, the model always predicts it; if it has none, the model predicts 0.
    """
    sample = with_batch_columns(
        bounded_sample(join_labels(docs, ratings, "grade"), max_texts, max_bytes),
        lambda texts: hashed_features(texts).to_lists(),
        "columns array<int>, values array<float>",
    )
    return fit_ordinal(*collect_features(sample, 1 << BUCKET_BITS))


def score_quality(docs: DataFrame, model: OrdinalModel, min_grade: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

    Texts with no words are scored from the thresholds alone. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        tail_probs = model.tails(hashed_features(texts))
        expected_grades = (tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1)
        return [
            expected_grades,
            tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0.0),
        ]

    return with_batch_columns(
        docs, score_batch, "expected_grade double, tail_probability double"
    )


def fit_ordinal(features: SparseMatrix, ratings: np.ndarray) -> OrdinalModel:
    """Maximise the L2-penalised likelihood. Fitting gaps in log space keeps thresholds ordered."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    num_features = features.shape[1]
    if len(grades) < 2:
        return OrdinalModel(
            np.append(grades, 0)[:1], np.empty(0), np.zeros(num_features)
        )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features], np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = sigmoid(scores - cutpoints[ranks])
        p_above = sigmoid(scores - cutpoints[ranks + 1])
        probs = np.maximum(p_at_least - p_above, 1e-300)
        lower = p_at_least * (1 - p_at_least) / probs
        upper = p_above * (1 - p_above) / probs
        cutpoint_grad = np.bincount(ranks, lower, len(cutpoints)) - np.bincount(
            ranks + 1, upper, len(cutpoints)
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = features.transposed_times(upper - lower) + L2_PENALTY * weights
        loss = L2_PENALTY * np.square(weights).sum() / 2 - np.log(probs).sum()
        return loss, np.append(weight_grad, gap_grad)

    weights, thresholds = unpack_params(
        minimize(loss_and_grad, np.zeros(num_features + len(grades) - 1), max_steps=80)
    )
    return OrdinalModel(grades, thresholds, weights)


def hashed_features(texts: pa.Array) -> SparseMatrix:
    """Build a hashed feature matrix with one row per text and ``2 ** BUCKET_BITS`` columns."""
    words = Words.of(texts.to_pylist())
    is_repeat = (words.letters == np.roll(words.letters, 1)) & ~words.opens_line
    feature_groups = (
        [words.letters & (1 << 8 * STEM_CHARACTERS) - 1],
        [words.shape, words.before, words.after],
        [words.shape, np.roll(words.shape, 1) * ~words.opens_line, is_repeat],
    )
    entries = []
    for group_index, components in enumerate(feature_groups):
        hashes = np.full(len(words), group_index + 1) * HASH_MULTIPLIER
        for component in components:
            hashes = (hashes + component) * HASH_MULTIPLIER
        buckets = (hashes >> 64 - BUCKET_BITS) % (1 << BUCKET_BITS)
        entries.append(words.text << BUCKET_BITS | buckets)
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    rows, columns = np.divmod(entries, 1 << BUCKET_BITS)
    frequencies = counts / np.bincount(words.text, minlength=len(texts))[rows]
    return SparseMatrix(
        rows, columns, np.sqrt(frequencies), (len(texts), 1 << BUCKET_BITS)
    )
