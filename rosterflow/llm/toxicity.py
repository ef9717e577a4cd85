"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

Spark computes the toxic and clean document frequencies of each hashed n-gram over all labelled
texts. N-grams whose ratio is not statistically significant are dropped. A logistic regression is
then fitted to the scaled indicators of a bounded sample. See Wang and Manning, "Baselines and
bigrams" (2012). Unlike word features, character n-grams catch inflected and concatenated insults.
Each n-gram has a presence indicator and a high-frequency indicator, which is rarely set by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import (
    SMALL_BATCH_BYTES,
    with_batch_columns,
    split_oversized_batches,
    code_points,
    limit_batch_bytes,
)
from rosterflow.llm.corpus import materialize
from rosterflow.llm.fitting import (
    SparseMatrix,
    bounded_sample,
    collect_features,
    join_labels,
    minimize,
    sigmoid,
)

NGRAM_LENGTHS = (3, 4, 5)
# Longer n-grams are extracted only at the start of a word.
STEM_LENGTHS = (6, 7, 8)
# An n-gram is frequent if it repeats and occurs at least once per this many characters.
FREQUENCY_SCALE_CHARACTERS = 1500
BUCKET_BITS = 22
BUCKET_MASK = (1 << BUCKET_BITS) - 1
BUCKETS_PER_BATCH = 1 << 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A feature's absolute log-count ratio minus two standard errors must exceed this threshold.
MIN_EVIDENCE = 0.5
L2_PENALTY = 4.0


@dataclass(frozen=True)
class ScaledNgrams:
    """Hash buckets that discriminate between toxic and clean texts, with their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    def features(self, texts: pa.Array) -> SparseMatrix:
        """Build a sparse matrix with one row per text, holding the ratio of each bucket present."""
        keys = _indicator_features(texts)
        rows, buckets = np.divmod(
            keys[self._is_used[keys & BUCKET_MASK]], 1 << BUCKET_BITS
        )
        columns = np.searchsorted(self.buckets, buckets)
        return SparseMatrix(
            rows, columns, self.ratios[columns], (len(texts), len(self.buckets))
        )

    @cached_property
    def _is_used(self) -> np.ndarray:
        mask = np.zeros(1 << BUCKET_BITS, bool)
        mask[self.buckets] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on :class:`ScaledNgrams` features."""

    grams: ScaledNgrams
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.grams.features(texts).times(self.weights) + self.bias)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 50_000,
    sample_texts: int = 20_000,
    sample_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Ratios are computed over all labelled documents. Weights are fitted on a sample capped at
    ``sample_texts`` distinct texts and ``sample_bytes`` in total. Null labels are ignored, and
    conflicting labels resolve to 1. A model trained with no toxic examples, or on empty input,
    classifies everything as clean.
    """
    labelled = join_labels(docs, labels, "toxic")
    ngrams = _fit_scaled_ngrams(labelled, max_features)
    sample = with_batch_columns(
        bounded_sample(labelled, sample_texts, sample_bytes),
        lambda texts: ngrams.features(texts).to_lists(),
        "columns array<int>, values array<float>",
        batch_bytes=SMALL_BATCH_BYTES,
    )
    features, targets = collect_features(sample, len(ngrams.buckets))
    signs = np.where(targets > 0, 1.0, -1.0)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = signs * (features.times(weights) + bias)
        errors = -signs * sigmoid(-margins)
        # Weakly regularize the bias towards -1 so texts with no features are classified as clean.
        penalty = (L2_PENALTY * np.square(weights).sum() + 0.1 * (bias + 1) ** 2) / 2
        weight_gradient = features.transposed_times(errors) + L2_PENALTY * weights
        loss = np.logaddexp(0, -margins).sum() + penalty
        return loss, np.append(weight_gradient, errors.sum() + 0.1 * (bias + 1))

    fitted_params = minimize(
        loss_and_gradient, np.zeros(len(ngrams.buckets) + 1), max_steps=100
    )
    return ToxicityModel(ngrams, fitted_params[:-1], float(fitted_params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` in [0, 1]. Texts with no selected n-grams are scored on the bias alone."""
    return with_batch_columns(
        docs,
        lambda texts: [model.scores(texts)],
        "toxicity double",
        batch_bytes=SMALL_BATCH_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(packed, model)
        .filter(F.col("toxicity") < threshold)
        .select("row.*")
    )


def _fit_scaled_ngrams(labelled: DataFrame, max_features: int) -> ScaledNgrams:
    limit_batch_bytes(labelled.sparkSession)
    partial_counts = labelled.mapInArrow(
        _count_document_frequencies, "bucket bigint, clean bigint, toxic bigint"
    )
    smoothed_sums = ((F.sum(label) + 1).alias(label) for label in ("clean", "toxic"))
    counts = materialize(partial_counts.groupBy("bucket").agg(*smoothed_sums))
    baseline_ratio = (
        counts.agg(F.log(F.sum("toxic") / F.sum("clean"))).first()[0] or 0.0
    )
    ratio = F.log(F.col("toxic") / F.col("clean")) - baseline_ratio
    evidence = F.abs(ratio) - 2 * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    significant = counts.filter(evidence > MIN_EVIDENCE).orderBy(
        evidence.desc(), "bucket"
    )
    table = (
        significant.limit(max_features)
        .select("bucket", ratio)
        .toArrow()
        .sort_by("bucket")
    )
    return ScaledNgrams(*(column.to_numpy() for column in table.columns))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's clean and toxic document frequencies for one partition."""
    counts = np.zeros((1 << BUCKET_BITS, 2), np.int32)
    for batch in split_oversized_batches(batches, SMALL_BATCH_BYTES):
        keys = _indicator_features(batch["text"])
        is_toxic = (batch["label"].to_numpy() > 0)[keys >> BUCKET_BITS]
        np.add.at(counts.reshape(-1), (keys & BUCKET_MASK) * 2 + is_toxic, np.int32(1))
    for start in range(0, len(counts), BUCKETS_PER_BATCH):
        clean, toxic = counts[start : start + BUCKETS_PER_BATCH].T.astype(np.int64)
        if len(nonzero := np.flatnonzero(clean | toxic)):
            columns = [start + nonzero, clean[nonzero], toxic[nonzero]]
            yield pa.record_batch(columns, ["bucket", "clean", "toxic"])


def _indicator_features(texts: pa.Array) -> np.ndarray:
    """Return the indicators of each text, packed as ``text_index << BUCKET_BITS | bucket``.

    Even buckets indicate presence, and odd buckets indicate high frequency.
    """
    codes, starts = code_points([f" {text.lower()}" for text in texts.to_pylist()])
    codes, sizes = np.maximum(codes[1:], ord(" ")), np.diff(starts, append=len(codes))
    text_keys = np.repeat(np.arange(len(texts)) << BUCKET_BITS, sizes)
    hashes, indicators = codes * HASH_MULTIPLIER, []
    for length in range(2, max(STEM_LENGTHS) + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * HASH_MULTIPLIER
        if length < min(NGRAM_LENGTHS):
            continue
        is_valid = text_keys[: len(hashes)] == text_keys[length - 1 :]
        if length in STEM_LENGTHS:
            is_valid &= codes[: len(hashes)] == ord(" ")
        buckets = (hashes[is_valid] >> 65 - BUCKET_BITS << 1).view(np.int64)
        keys, counts = np.unique(
            text_keys[length - 1 :][is_valid] | buckets, return_counts=True
        )
        is_frequent = (counts > 1) & (
            counts * FREQUENCY_SCALE_CHARACTERS >= sizes[keys >> BUCKET_BITS]
        )
        indicators += [keys, keys[is_frequent] + 1]
    return np.concatenate(indicators)
