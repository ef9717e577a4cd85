"""Tests for PII detection and masking. All addresses, numbers, names and credentials are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.crf import LinearChainCRF, Lockstep, negative_log_likelihood
from rosterflow.llm.pii import mask_pii, train_tagger
from rosterflow.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from rosterflow.llm.pii_patterns import find_pattern_spans
from rosterflow.llm.reports import personal_data_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, generate_text, read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
START_MASK = np.array([1, 0, 0, 1, 1, 0, 0, 0], bool)


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(char) for char in match if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            scaled = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
            return (
                13 <= len(digits) <= 19
                and sum(n - 9 * (n > 9) for n in scaled) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind in ("card", "phone") or "." in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def path_score(model, features, path):
    transitions = (
        model.transitions[path[i - 1], path[i]] for i in np.flatnonzero(~START_MASK)
    )
    return model.weights[features, path].sum() + sum(transitions)


@pytest.fixture
def random_chain():
    rng = np.random.default_rng(3)
    model = LinearChainCRF(rng.normal(size=(6, 3)), 2 * rng.normal(size=(3, 3)))
    return model, rng.integers(6, size=(2, len(START_MASK)))


def test_viterbi_finds_highest_scoring_path(random_chain):
    model, features = random_chain
    best = max(
        product(range(3), repeat=8), key=lambda path: path_score(model, features, path)
    )
    assert tuple(model.viterbi(features, START_MASK)) == best


def test_nll_matches_brute_force_and_gradient_matches_finite_differences(random_chain):
    (model, features), labels = random_chain, np.array([0, 1, 2, 2, 1, 1, 0, 2])

    def loss(params):
        crf = LinearChainCRF(*np.split(params.reshape(-1, 3), [6]))
        return negative_log_likelihood(crf, features, Lockstep.of(START_MASK), labels)

    params = np.append(model.weights, model.transitions)
    nll, gradient = loss(params)
    scores = [path_score(model, features, path) for path in product(range(3), repeat=8)]
    assert nll == pytest.approx(
        np.logaddexp.reduce(scores) - path_score(model, features, labels)
    )
    finite_diffs = [
        (loss(params + step)[0] - nll) / 1e-6 for step in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@.-+( é0", "@b.c", "1.", "255.", "256", "4111", " 1111"])
    )
)
def test_linear_time_patterns_match_reference_patterns(parts):
    text = "".join(parts * 2)
    assert find_pattern_spans(text) == reference_spans(text)


def test_report_includes_all_pattern_spans(spark, corpus):
    expected, spans_by_digest = [], {}
    for doc_id, text in read_rows(corpus):
        spans = [":".join(map(str, span)) for span in reference_spans(text or "")]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
        expected.append((doc_id, *counts, digest))
        spans_by_digest[digest] = spans
    rows = personal_data_spans(spark, corpus).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    assert all(
        set(spans_by_digest[row.base_sha256]) <= set(row.spans.split(","))
        for row in rows
    )


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, 500, seed=1).collect()
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    tagged = tagger.tag([example.text for example in examples])
    predicted = {(n, *span) for n, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_tagger_finds_no_spans_in_texts_without_pii(tagger, sample_dir):
    texts = [
        text
        for _, text in read_rows(sample_dir)
        if not re.search("[0-9]{2}|=|AKIA", text)
    ]
    assert len(texts) > 800 and not any(
        tagger.tag([*texts, generate_text(1, 500).title()])
    )


def test_batch_tagging_matches_individual_tagging(tagger):
    texts = [
        "Dear",
        "Ann Lee",
        "token =",
        "0af3c2d9e1b47a55c0",
        *filter(None, EDGE_CASE_TEXTS[:10]),
    ]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_mask_pii_replaces_pattern_and_tagger_spans(spark, tagger):
    cases = {
        "😀 ann@example.org, 10.0.0.1": "😀 <EMAIL>, <IP>",
        "from 10.0.0.1@example.org": "from <EMAIL>",
        "ask Dr. Ann Lee at 12 Elm Street today": "ask Dr. <NAME> at <ADDRESS> today",
        "mistyped 4111111111111112, call (555) 010-9999": "mistyped <CARD>, call <PHONE>",
        "use password=0af3c2d9e1b47a55c0 here": "use password=<SECRET> here",
        "version 2.0 of 2019 costs $4.99": "version 2.0 of 2019 costs $4.99",
        None: None,
    }
    rows = [(text, text, text and len(text)) for text in cases]
    docs = spark.createDataFrame(rows, "masked string, text string, n_chars long")
    expected = [
        (text, masked, masked and len(masked)) for text, masked in cases.items()
    ]
    assert sort_rows(mask_pii(docs, tagger).collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("plain words", [None])]])
def test_untrained_tagger_returns_only_pattern_spans(spark, rows):
    untrained = train_tagger(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert untrained.spans(["Mr. Lee, 10.0.0.1", ""]) == [[("ip", 9, 17, True)], []]
