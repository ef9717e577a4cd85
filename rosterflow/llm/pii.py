"""Detect and mask PII with a conditional random field (CRF) over word shapes.

Features include each word's shape, length, adjacent punctuation and context words. The tagger is
trained on a small table of labelled texts and labels lines with batched Viterbi decoding. It
supplements the regex patterns with PII they cannot match: names, street addresses, credentials,
and numbers in other formats or with typos.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import (
    SMALL_BATCH_BYTES,
    with_batch_columns,
    sizes_to_offsets,
    valid_utf8_text,
)
from rosterflow.llm.crf import LinearChainCRF, fit_crf
from rosterflow.llm.fitting import bounded_sample
from rosterflow.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from rosterflow.llm.word_shapes import Words

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
# Context window for each word attribute, as offsets from the word being labelled.
FEATURE_WINDOWS = {
    "shape": (-1, 0, 1),
    "kinds": (-1, 0, 1),
    "size": (-1, 0, 1),
    "before": (0,),
    "after": (0,),
    "stem": (0,),
    "word": (-2, -1, 1, 2),
}
# Minimum occurrences in the training data for an attribute value to get its own weights.
MIN_COUNT = 6
OUTSIDE = ("", False)


@dataclass(frozen=True)
class ShapeFeatures:
    """Maps word attributes to feature IDs. ``known`` holds each attribute's sorted vocabulary."""

    known: dict[str, np.ndarray]

    @classmethod
    def seen_in(cls, words: Words) -> "ShapeFeatures":
        """Build vocabularies from attribute values that occur at least ``MIN_COUNT`` times."""
        value_counts = {
            name: np.unique_counts(values)
            for name, values in _word_attributes(words).items()
        }
        return cls(
            {
                name: np.sort(v[counts >= MIN_COUNT])
                for name, (v, counts) in value_counts.items()
            }
        )

    def __len__(self) -> int:
        return sum(
            (len(self.known[name]) + 2) * len(FEATURE_WINDOWS[name])
            for name in FEATURE_WINDOWS
        )

    def of(self, words: Words) -> np.ndarray:
        """Encode ``words`` as feature IDs, with one row per attribute and window offset.

        Out-of-vocabulary values and positions across a line boundary have their own IDs.
        """
        line_ids = np.cumsum(words.opens_line, dtype=np.int32)
        rows = []
        base_id = 0
        crosses_line = {
            offset: _shift_values(line_ids, offset) != line_ids
            for offset in range(-2, 3)
        }
        for name, values in _word_attributes(words).items():
            vocab = self.known[name]
            value_ids = np.searchsorted(vocab, values).astype(np.int32)
            value_ids[np.append(vocab, 0)[value_ids] != values] = len(vocab)
            for offset in FEATURE_WINDOWS[name]:
                row = _shift_values(value_ids, offset) + base_id
                row[crosses_line[offset]] = base_id + len(vocab) + 1
                rows.append(row)
                base_id += len(vocab) + 2
        return np.array(rows)


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger. Labels are BIO-style ``(kind, is_continuation)``; 0 is ``OUTSIDE``."""

    features: ShapeFeatures
    labels: list[tuple[str, bool]]
    chain: LinearChainCRF

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Predict the spans in each text using only the CRF."""
        words = Words.of(texts)
        label_ids = self.chain.viterbi(self.features.of(words), words.opens_line)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        is_begin_label = [
            bool(kind) and not is_continuation for kind, is_continuation in self.labels
        ]
        continuation_ids = np.append(np.where(words.opens_line, 0, label_ids), 0)
        for first in np.flatnonzero(np.take(is_begin_label, label_ids)).tolist():
            kind, last, start = (
                self.labels[label_ids[first]][0],
                first,
                int(words.start[first]),
            )
            while self.labels[continuation_ids[last + 1]] == (kind, True):
                last += 1
            if kind == "phone" and texts[words.text[first]].endswith(
                ("+", "("), 0, start
            ):
                start -= 1
            end = int(words.start[last] + words.length[last])
            spans_by_text[words.text[first]].append((kind, start, end))
        return spans_by_text

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's regex spans, plus any CRF spans that do not overlap them."""
        results = []
        for text, crf_spans in zip(texts, self.tag(texts), strict=True):
            pattern_spans, covered = find_pattern_spans(text), bytearray(len(text))
            for _, start, end in pattern_spans:
                covered[start:end] = b"\1" * (end - start)
            extra_spans = [
                (kind, lo, hi, False)
                for kind, lo, hi in crf_spans
                if 1 not in covered[lo:hi]
            ]
            results.append(
                sorted(
                    [(*span, True) for span in pattern_spans] + extra_spans,
                    key=_span_sort_key,
                )
            )
        return results


def train_tagger(
    examples: DataFrame, max_texts: int = 20_000, max_bytes: int = 2 << 20
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (``kind``, and ``start``/``end`` in code points).

    Uses at most ``max_texts`` distinct texts totalling at most ``max_bytes``. Null spans are
    ignored. If the training data has no spans, the tagger reports only regex matches.
    """
    labelled = examples.select(valid_utf8_text(), F.col("spans").alias("label"))
    rows = sorted(bounded_sample(labelled, max_texts, max_bytes).collect())
    words = Words.of([row["text"] for row in rows])
    word_labels = [OUTSIDE] * len(words)
    text_bounds = pairwise(
        sizes_to_offsets(np.bincount(words.text, minlength=len(rows)))
    )
    for row, (text_start, text_end) in zip(rows, text_bounds, strict=True):
        for span in row["label"] or []:
            if span and None not in (span["kind"], span["start"], span["end"]):
                lo, hi = np.searchsorted(
                    words.start[text_start:text_end], [span["start"], span["end"]]
                )
                for i in range(lo, hi):
                    word_labels[text_start + i] = span["kind"], bool(i > lo)

    labels = sorted({OUTSIDE, *word_labels})
    features = ShapeFeatures.seen_in(words)
    label_ids = np.array([labels.index(label) for label in word_labels], np.int64)
    crf = fit_crf(
        features.of(words), words.opens_line, label_ids, (len(features), len(labels))
    )
    return Tagger(features, labels, crf)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``.

    Spans are sorted by kind (email, ip, card, phone, then the rest alphabetically), then by start.
    Spans from different patterns may overlap. Empty texts have no spans. Requires no shuffle.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [tagger.spans(texts.to_pylist())]

    return with_batch_columns(
        docs, detect_batch, f"spans {SPANS_TYPE}", batch_bytes=SMALL_BATCH_BYTES
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``<EMAIL>``; update ``n_chars`` if present.

    Overlapping spans share one placeholder. Rows with null text or no PII are left unchanged.
    """

    def mask_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, tagger.spans(texts), strict=True)
        return [
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    rows = docs.select("text", F.struct("*").alias("row"))
    rows = with_batch_columns(
        rows, mask_batch, "masked string", batch_bytes=SMALL_BATCH_BYTES
    )
    masked_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", length)
    output_row = F.when(F.isnull("masked"), F.col("row")).otherwise(masked_row)
    return rows.select(output_row.alias("row")).select("row.*")


def _word_attributes(words: Words) -> dict[str, np.ndarray]:
    return {
        "shape": words.shape,
        "kinds": words.kinds,
        "size": np.minimum(words.length, 24) << 8 | words.kinds,
        "before": words.before,
        "after": words.after,
        "stem": np.where(words.length > 1, words.letters & 0xFFFFFFFF, 0),
        "word": np.where(words.length > 1, words.letters, 0),
    }


def _shift_values(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, or 0 where that is out of bounds."""
    return np.pad(values, abs(offset))[abs(offset) + offset :][: len(values)]


def _span_sort_key(span: tuple) -> tuple:
    return (PATTERN_KINDS + span[:1]).index(span[0]), span


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
