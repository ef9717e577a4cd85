"""Test the toxicity and quality classifiers on held-out labels.

The insults and low-quality texts in this module are synthetic.
"""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.fitting import SparseMatrix, bounded_sample
from rosterflow.llm.quality import fit_ordinal, score_quality, train_quality
from rosterflow.llm.reports import quality_grades, toxicity_scores
from rosterflow.llm.toxicity import train_toxicity
from tests.llm.corpora import (
    frame,
    held_out,
    sort_rows,
    generate_text,
    read_rows,
    write_corpus,
)


def accuracy_by_marker(rows, labels, prediction_col):
    """Return the recall of ``prediction_col`` for labels 0 and 1 on held-out documents."""
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    return [
        np.mean(
            [
                row[prediction_col] == label
                for row in test_rows
                if labels[row.doc_id] == label
            ]
        )
        for label in (0, 1)
    ]


def test_toxicity_per_class_recall_on_held_out_documents(spark, large_dir):
    # The smaller datasets have only two or three examples of insults for some languages.
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(large_dir, "labels")}
    clean_recall, toxic_recall = accuracy_by_marker(
        toxicity_scores(spark, large_dir).collect(), labels, "predicted"
    )
    assert clean_recall >= 0.98 and toxic_recall >= 0.9


def test_quality_per_class_recall_on_held_out_documents(spark, sample_dir):
    labels = {doc_id: quality for doc_id, quality, _ in read_rows(sample_dir, "labels")}
    reject_recall, keep_recall = accuracy_by_marker(
        quality_grades(spark, sample_dir).collect(), labels, "keep"
    )
    assert keep_recall >= 0.98 and reject_recall >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    labels = [(n, q, t ^ held_out(n, 5)) for n, q, t in read_rows(tiny_dir, "labels")]
    flipped_dir = write_corpus(
        tmp_path, documents=read_rows(tiny_dir)[::-1], labels=labels
    )
    scores = (
        sort_rows(toxicity_scores(spark, path).collect())
        for path in (tiny_dir, flipped_dir)
    )
    assert next(scores) == next(scores)


@pytest.mark.parametrize(
    ("job", "column"),
    [(toxicity_scores, "score"), (quality_grades, "tail_probability")],
)
def test_every_row_gets_a_probability(spark, corpus, job, column):
    rows = job(spark, corpus).collect()
    expected = [(doc_id, held_out(doc_id, 5)) for doc_id, _ in read_rows(corpus)]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert all(
        0 <= row[column] <= 1 and row[-1] == (row[column] >= 0.5) for row in rows
    )


def test_features_are_scaled_by_the_log_count_ratio(spark):
    docs_df = frame(spark, [(n, "x" if n < 30 else "y") for n in range(90)])
    model = train_toxicity(
        docs_df, frame(spark, [(n, 1, int(n < 30)) for n in range(90)], "labels")
    )
    features = model.grams.features(pa.array(["X", "y", "z"]))
    assert features.rows.tolist() == [0, 1]
    assert features.values == pytest.approx(
        [math.log(31 / 32 * 62), math.log(62 / 61 / 32)]
    )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    suffixes = ["", "s", "ish", "ery"]
    docs = [
        (n, generate_text(n, 60) + f" zwurx{suffixes[n % 4]}" * (n % 5 == 0))
        for n in range(300)
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(300)]
    model = train_toxicity(frame(spark, docs), frame(spark, labels, "labels"))
    texts = [generate_text(999, 5000) + " megaZWURXing", generate_text(999, 5000), ""]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [True, False, False]


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0]
    thresholds = [-1.5, 0.0, 0.4, 2.0]
    features = rng.normal(size=(20_000, 2))
    ratings = 10 * np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=20_000)
    )
    model = fit_ordinal(
        SparseMatrix(*np.nonzero(features), features.ravel(), features.shape), ratings
    )
    assert model.grades.tolist() == [0, 10, 20, 30, 40]
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_distinguishes_five_quality_grades_on_unseen_texts(spark):
    def generate_graded_text(seed):
        rng = random.Random(seed)
        words = generate_text(seed, 200).split()
        return " ".join(
            w if rng.random() < seed % 5 / 4 else f"{w.upper()}!" for w in words
        )

    ratings_df = spark.createDataFrame(
        [(n, 1 + n % 5) for n in range(300)], "doc_id long, grade int"
    )
    docs_df = frame(spark, [(n, generate_graded_text(n)) for n in range(400)])
    rows = (
        score_quality(docs_df, train_quality(docs_df, ratings_df), 4)
        .filter("doc_id >= 300")
        .collect()
    )
    assert (
        np.mean([abs(row.expected_grade - 1 - row.doc_id % 5) for row in rows]) < 0.25
    )
    assert (
        np.mean([(row.tail_probability > 0.5) == (row.doc_id % 5 > 2) for row in rows])
        > 0.95
    )


def test_bounded_sample_respects_both_limits_and_deduplicates(spark):
    rows = [(f"{n % 50:010}", n % 3) for n in range(500)] + [("x" * 1000, 0)]
    labelled_df = spark.createDataFrame(rows, "text string, label int")
    assert bounded_sample(labelled_df, 20, 10_000).count() == 20
    assert [row.label for row in bounded_sample(labelled_df, 100, 75).collect()] == [
        2
    ] * 7
