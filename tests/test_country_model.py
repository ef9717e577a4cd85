"""Tests for the country model, evaluated on held-out rows."""

import logging
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rosterflow.plans.geography.country_model import (
    accuracy_report,
    apply_rules,
    predict_country,
    train_rules,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import create_small_table, stage
from tests.comparing import query
from tests.feeds import START, record


def test_model_outperforms_city_baseline(spark, sample_dir, caplog):
    served = query(
        """SELECT email, city, country,
                  epoch(updated_at) < epoch(DATE '2024-08-20') AND country <> '' AS trains
           FROM served_profiles""",
        sample_dir,
    )
    training = [row for row in served if row["trains"]]
    held_out = [row for row in served if not row["trains"]]

    def predict_by_city(row):
        same_city = [
            other for other in training if other["city"] == row["city"] is not None
        ]
        counts = Counter(other["country"] for other in same_city or training)
        return min(counts, key=lambda country: (-counts[country], country))

    def accuracy(predict):
        return np.mean(
            [predict(row) == row["country"] for row in held_out if row["country"]]
        )

    with caplog.at_level(logging.INFO, "rosterflow"):
        result = predict_country(spark, sample_dir).collect()
    predicted = {row.email: row.predicted_country for row in result}
    assert set(predicted) == {row["email"] for row in held_out}
    assert set(predicted.values()) <= {row["country"] for row in training}
    assert all(0 <= row.confidence <= 1 for row in result)

    model_accuracy = accuracy(lambda row: predicted[row["email"]])
    baseline_accuracy = accuracy(predict_by_city)
    assert model_accuracy > baseline_accuracy
    assert (
        str(model_accuracy)[:6] in caplog.text
        and str(baseline_accuracy)[:6] in caplog.text
    )


def test_uninformative_features_do_not_outweigh_city(spark):
    profiles = spark.range(6000).selectExpr(
        "string(id) AS email",
        "string(id % 300) AS city",
        "IF(pmod(hash(id, 0), 3) = 0, 'Common', string(id % 20)) AS country",
        "string(pmod(hash(id, 1), 900)) AS full_name",
        "string(pmod(hash(id, 2), 50)) AS location",
        "pmod(hash(id, 3), 3000) AS postcode",
        "float(hash(id, 4) % 90) AS latitude",
        "float(hash(id, 5) % 180) AS longitude",
    )
    rules = stage(train_rules(profiles.filter("id < 4000")))
    report = accuracy_report(apply_rules(profiles.filter("id >= 4000"), rules)).first()
    assert report.accuracy > report.baseline_accuracy - 0.005


def test_predictions_ignore_label_and_cover_edge_case_rows(spark, awkward_dir):
    served = Dataset(spark, awkward_dir).served()
    rules = stage(train_rules(served.filter("country != ''")))
    blank = create_small_table(spark, [["blank"]], "email string")
    profiles = served.unionByName(blank, allowMissingColumns=True)
    predictions, relabeled_predictions = (
        sorted(apply_rules(df, rules).drop("country").collect())
        for df in (profiles, profiles.withColumn("country", F.lit("Elsewhere")))
    )
    assert predictions == relabeled_predictions
    assert len(predictions) == profiles.count()
    assert all(value is not None for row in predictions for value in row)


def test_prediction_is_null_without_training_data(spark, dataset_of):
    dataset = dataset_of(served_profiles=[record(updated_at=START)])
    predicted = predict_country(spark, dataset.folder).collect()
    assert predicted == [("zoe@mail.example", "France", None, None)]
