"""Test the class bigram model against reference counts and on held-out text."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.class_model import score_texts, train_class_model, word_classes
from rosterflow.llm.exchange import find_best_classes, class_bigrams, exchange_classes
from rosterflow.llm.reports import language_model_scores
from tests.llm.corpora import (
    frame,
    held_out,
    sort_rows,
    split_words,
    generate_text,
    read_rows,
)


def tokenize_with_boundary(text):
    return [*split_words(text), ""]


def log_likelihood(bigrams, classes, n_classes):
    pair_counts = class_bigrams(bigrams, classes, n_classes)
    n_log_n = [
        (n * np.log(np.maximum(n, 1))).sum()
        for n in (pair_counts, pair_counts.sum(axis=1))
    ]
    return n_log_n[0] - 2 * n_log_n[1]


def count_bigrams(units, n_units):
    counts = np.zeros((n_units, n_units))
    np.add.at(counts, (np.roll(units, 1), units), 1)
    return counts


def test_counts_and_unigram_scores_match_reference(spark, corpus):
    docs = read_rows(corpus)
    train_texts = (text for doc_id, text in docs if not held_out(doc_id, 10))
    counts = Counter(
        token for text in train_texts for token in tokenize_with_boundary(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in docs:
        freqs = [counts[token] for token in tokenize_with_boundary(text)]
        score = sum(math.log10((count + 0.1) / smoothed_total) for count in freqs)
        n_known = len(freqs) - freqs.count(0)
        expected.append(
            (doc_id, held_out(doc_id, 10), len(freqs), n_known, counts.total(), score)
        )

    rows = language_model_scores(spark, corpus).collect()
    for row, expected_row in zip(sort_rows(rows), sort_rows(expected), strict=True):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(
            expected_row[5], rel=1e-9
        )
        assert -math.inf < row[6] < 0


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_score_sums_transition_and_emission_log_probabilities(spark, broadcast_words):
    train_docs = [(n, generate_text(n, 100)) for n in range(20)]
    model = train_class_model(
        frame(spark, train_docs), 5, 30, 10, broadcast_words=broadcast_words
    )
    vocabulary = {row.word: row for row in word_classes(model).collect()}

    def get_class(word):
        if word in vocabulary:
            return vocabulary[word]["class"]
        return model.tables.classes[model.tables.units.of(pa.array([word]))[0]]

    pair_counts = Counter(
        (vocabulary[a]["class"], vocabulary[b]["class"])
        for _, text in train_docs
        for a, b in pairwise(["", *tokenize_with_boundary(text)])
    )

    def compute_probability(prev_word, word):
        a, b = get_class(prev_word), get_class(word)
        member_counts = [
            row["count"] + 0.1 for row in vocabulary.values() if row["class"] == b
        ]
        count = vocabulary[word]["count"] if word in vocabulary else 0
        transition = (pair_counts[a, b] + 0.1) / sum(
            pair_counts[a, c] + 0.1 for c in range(5)
        )
        return transition * (count + 0.1) / (sum(member_counts) + 0.1)

    docs = [
        (0, generate_text(99, 50)),
        (0, generate_text(99, 50)),
        (1, None),
        (2, "Unseen the THE"),
    ]
    rows = score_texts(frame(spark, docs), model).orderBy("doc_id").collect()
    for row, (_, text) in zip(rows, docs, strict=True):
        pairs = pairwise(["", *tokenize_with_boundary(text)])
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(*pair)) for pair in pairs)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_exchange_converges_to_local_optimum():
    bigrams = count_bigrams(np.random.default_rng(0).zipf(1.3, 3000) % 25, 25)
    classes = exchange_classes(bigrams, 4, max_sweeps=50)
    for unit in range(25):
        for class_id in range(4):
            candidate = np.where(np.arange(25) == unit, class_id, classes)
            assert (
                log_likelihood(bigrams, candidate, 4)
                <= log_likelihood(bigrams, classes, 4) + 1e-6
            )


def test_find_best_classes_maximizes_single_move_likelihood():
    rng = np.random.default_rng(2)
    bigrams = count_bigrams(rng.zipf(1.3, 3000) % 60, 60)
    classes = rng.integers(4, size=60)
    off_diag = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(4)[classes]
    neighbours = np.column_stack(
        [off_diag @ one_hot, off_diag.T @ one_hot, bigrams.diagonal()]
    )
    best_classes = find_best_classes(
        neighbours, classes, class_bigrams(bigrams, classes, 4)
    )
    for unit, best_class in enumerate(best_classes):
        candidates = [
            np.where(np.arange(60) == unit, class_id, classes) for class_id in range(4)
        ]
        assert best_class == np.argmax(
            [log_likelihood(bigrams, c, 4) for c in candidates]
        )


def test_rare_words_with_same_suffix_cluster_by_part_of_speech(spark):
    rng = np.random.default_rng(3)

    def generate_sentence():
        noun, verb = rng.integers(2500, size=2)
        return f"the noun-{noun}-ing will verb-{verb}-ing"

    docs_df = frame(
        spark,
        [(n, " ".join(generate_sentence() for _ in range(500))) for n in range(220)],
    )
    words = word_classes(train_class_model(docs_df, 5, broadcast_words=100)).collect()
    pairs = {(row.word.split("-")[0], row["class"]) for row in words if row.word}
    assert len(words) == 5003
    assert len(pairs) == len({word_class for _, word_class in pairs})


def test_perplexity_on_unseen_text_reflects_word_order(spark):
    rng = np.random.default_rng(1)

    def generate_sentences(pos_tags):
        return " ".join(
            f"{tag}{rng.integers(12)}" for _ in range(30) for tag in pos_tags
        )

    grammar = ["article", "noun", "verb"]
    model = train_class_model(
        frame(spark, [(n, generate_sentences(grammar)) for n in range(30)]), 4
    )
    pairs = {
        (row.word.rstrip("0123456789"), row["class"])
        for row in word_classes(model).collect()
    }
    assert len(pairs) == len({word_class for _, word_class in pairs}) == 4

    docs_df = frame(
        spark,
        [(0, generate_sentences(grammar)), (1, generate_sentences(grammar[::-1]))],
    )
    correct_order, reversed_order = (
        score_texts(docs_df, model).orderBy("doc_id").collect()
    )
    assert correct_order.score > correct_order.unigram_score
    assert correct_order.perplexity < 14 < 1000 < reversed_order.perplexity


def test_training_reads_each_text_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = frame(spark, [(n, generate_text(n, 50)) for n in range(10)])
    train_class_model(
        docs_df.mapInArrow(count_rows, docs_df.schema), 3, 10, 5, max_sweeps=1
    )
    assert rows_read.value == 2 * 10
