"""Test license mention detection against a naive scan, and fuzzy matching of edited notices."""

import re

import pytest

from rosterflow.llm.license_templates import TEMPLATES
from rosterflow.llm.licenses import scan_licenses
from rosterflow.llm.reports import license_labels
from tests.llm.corpora import ascii_lower, frame, sort_rows, generate_text, read_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def extract_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def collect_notices(spark, texts, **options):
    result_df = scan_licenses(frame(spark, list(enumerate(texts))), **options).orderBy(
        "doc_id"
    )
    return [[tuple(notice) for notice in row.notices] for row in result_df.collect()]


def test_mentions_match_naive_scan(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus):
        words = extract_words(text)
        mentions = {
            pos: label
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        labels = ",".join(sorted(set(mentions.values())))
        expected.append((doc_id, len(words), len(mentions), *position_bounds, labels))
    rows = license_labels(spark, corpus).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.labels or row.score == 0)


def test_each_template_matches_exact_span_and_outranks_similar_templates(spark):
    cases = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    notices = collect_notices(
        spark,
        [
            f"{generate_text(1, 30)} {text.upper()} {generate_text(2, 9)}"
            for _, text in cases
        ],
    )
    assert notices == [
        [(30, 29 + len(extract_words(text)), label, 1.0)] for label, text in cases
    ]


def test_edits_shift_alignment_and_lower_score_until_no_match(spark):
    words = extract_words(TEMPLATES["mit"][-1])
    edited = [
        *words[:10],
        "added",
        "twice",
        *words[10:25],
        *words[26:35],
        "changed",
        *words[36:],
    ]
    corrupted = ["other" if pos % 4 == 0 else word for pos, word in enumerate(words)]
    texts = map(
        " ".join, [edited, words[4:], words + words, corrupted, words[25:] + words[:25]]
    )
    n_words = len(words)
    assert collect_notices(
        spark, [*texts, "under the BSD License", "All rights reserved. " * 2]
    ) == [
        [(0, n_words, "mit", pytest.approx(1 - 4 / n_words))],
        [(0, n_words - 5, "mit", pytest.approx(1 - 4 / n_words))],
        [(0, n_words - 1, "mit", 1.0), (n_words, 2 * n_words - 1, "mit", 1.0)],
        [],
        [],
        [],
        [(0, 2, "all-rights-reserved", 1.0), (3, 5, "all-rights-reserved", 1.0)],
    ]


def test_single_gap_can_use_full_edit_budget_and_spurious_matches_are_ignored(spark):
    mit_words = extract_words(TEMPLATES["mit"][-1])
    terms = [f"term{n}" for n in range(100)]
    texts = [
        [*mit_words[:25], *["added"] * 9, *mit_words[25:]],
        [*mit_words[:25], *["added"] * 10, *mit_words[25:]],
        [*terms[:50], *["added"] * 20, *terms[50:]],
        [*terms[:40], *terms[60:]],
        [*terms, *["added"] * 12, *terms[-3:]],
    ]
    templates = {"mit": TEMPLATES["mit"], "house": [" ".join(terms)]}
    assert collect_notices(spark, map(" ".join, texts), templates=templates) == [
        [(0, 57, "mit", pytest.approx(1 - 9 / 49))],
        [],
        [(0, 119, "house", pytest.approx(0.8))],
        [(0, 79, "house", pytest.approx(0.8))],
        [(0, 99, "house", 1.0)],
    ]


def test_supports_and_validates_custom_templates(spark):
    custom_templates = {"house": ["For internal use only"]}
    notices = collect_notices(
        spark, ["Draft, for INTERNAL use only!"], templates=custom_templates, phrases={}
    )
    assert notices == [[(1, 4, "house", 1.0)]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        collect_notices(spark, [""], templates={"short": ["two words"]})
