"""Infer a profile's country from its other fields, to impute missing values and check recent rows.

The model is a table of rules. Every feature value seen in training, such as a city, a grid cell or
a street, votes for its most frequent country. Votes are weighted by how predictive the feature is,
so an uninformative field does no harm. Training is an aggregation and prediction is a join, so the
model scales with the data.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.geo import at_origin, grid_cell, has_valid_coordinates
from rosterflow.functions.text import is_non_empty, normalise_spaces
from rosterflow.functions.times import timestamp_literal
from rosterflow.schemas import COORDINATES
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder, stage

DEFAULT_TRAIN_BEFORE = datetime(2024, 8, 20, tzinfo=UTC)
# A constant feature shared by all profiles; its rule predicts the most frequent country.
FALLBACK_FEATURE = "any"
# Clamp feature strength so that no feature is treated as useless or perfectly predictive.
STRENGTH_RANGE = (1e-6, 0.98)

log = logging.getLogger(__name__)


def _explode_features(with_fallback: bool) -> Column:
    """Explode a profile into one row per feature, with its name (``clue``) and ``value``."""

    def cell_key(degrees: int) -> Column:
        cell = F.concat_ws("/", *(grid_cell(axis, 1 / degrees) for axis in COORDINATES))
        return F.when(has_valid_coordinates() & ~at_origin(), cell)

    features = {
        "city": F.col("city"),
        "near_cell": cell_key(1),
        "wide_cell": cell_key(4),
        "far_cell": cell_key(15),
        "postcode": F.col("postcode").cast("string"),
        "postal_area": F.expr("string(postcode div 1000)"),
        "street": normalise_spaces(F.regexp_replace("location", r"\A[^,]*,", "")),
        "family_name": F.substring_index(F.trim("full_name"), " ", -1),
    }
    if with_fallback:
        features[FALLBACK_FEATURE] = F.lit("")
    entries = (
        F.struct(F.lit(name).alias("clue"), features[name].alias("value"))
        for name in features
    )
    return F.inline(F.array(*entries))


def train_rules(training: DataFrame) -> DataFrame:
    """Learn one rule per feature and value: its ``rule_country``, ``reliability`` and ``weight``.

    A feature's strength is the chance-corrected rate at which two profiles that share a value also
    share their country. It sets the prior of a Dirichlet-multinomial model: the weaker the feature,
    the more profiles it takes for a rule's own counts to outweigh the prior.
    """
    count = F.col("count")
    rules = stage(
        training.select("country", _explode_features(with_fallback=True))
        .filter(F.isnotnull("value"))
        .groupBy("clue", "value", "country")
        .count()
        .groupBy("clue", "value")
        .agg(
            F.min(F.struct(-count, "country"))["country"].alias("rule_country"),
            F.max(count).alias("hits"),
            F.sum(count).alias("profiles"),
            F.try_divide(F.sum(count * (count - 1.0)), F.sum(count) - 1).alias(
                "agreeing"
            ),
        )
    )
    agreement = F.expr("sum(agreeing) / sum(IF(profiles > 1, profiles, NULL))")
    agreement_rates = dict(rules.groupBy("clue").agg(F.zeroifnull(agreement)).collect())
    chance = agreement_rates.pop(FALLBACK_FEATURE, 0.0)

    lower, upper = STRENGTH_RANGE
    strength = F.lit(lower)
    for feature, rate in agreement_rates.items():
        corrected_rate = min(
            max((rate - chance) / max(1 - chance, lower), lower), upper
        )
        strength = F.when(F.col("clue") == feature, corrected_rate).otherwise(strength)
    return (
        rules.withColumn("strength", strength)
        .withColumn(
            "prior", F.expr(f"IF(clue = '{FALLBACK_FEATURE}', 0, 1 / strength - 1)")
        )
        .withColumn("explained", F.expr("strength * profiles / (profiles + prior)"))
        .selectExpr(
            "clue",
            "value",
            "rule_country",
            f"(hits + prior * {chance:e}) / (profiles + prior) AS reliability",
            f"IF(hits > prior * sqrt({chance:e}), explained / (1 - explained), 0) AS weight",
        )
    )


def apply_rules(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Predict a country for each email, passing its stored ``country`` through without using it.

    ``baseline_country`` is the prediction from the city rule alone. Pass materialised ``rules``.
    """
    fallback = rules.filter(F.col("clue") == FALLBACK_FEATURE).first()
    fallback_country = F.lit(fallback and fallback["rule_country"]).cast("string")
    fallback_confidence = F.lit(fallback and fallback["reliability"]).cast("double")
    votes = (
        profiles.select("email", "country", _explode_features(with_fallback=False))
        .filter("value IS NOT NULL OR clue = 'city'")
        .join(rules, ["clue", "value"], "left")
        .groupBy("email", "country", "rule_country")
        .agg(
            F.expr("sum(weight * reliability) AS support"),
            F.sum("weight").alias("weight"),
            F.expr("bool_or(clue = 'city') AS by_city"),
        )
    )
    top_vote = F.max(F.when(F.col("support") > 0, F.struct("support", "rule_country")))
    city_prediction = F.max(F.when(F.col("by_city"), F.col("rule_country")))
    return votes.groupBy("email", "country").agg(
        F.coalesce(top_vote["rule_country"], fallback_country).alias(
            "predicted_country"
        ),
        F.coalesce(top_vote["support"] / F.sum("weight"), fallback_confidence).alias(
            "confidence"
        ),
        F.coalesce(city_prediction, fallback_country).alias("baseline_country"),
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the model and baseline accuracy on the rows that have a country."""
    return predictions.filter(is_non_empty("country")).selectExpr(
        "count(*) AS checked_profiles",
        "avg(int(predicted_country = country)) AS accuracy",
        "avg(int(baseline_country = country)) AS baseline_accuracy",
    )


def predict_country(
    spark: SparkSession, data_dir: str, *, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train on older rows with a country, save the model, and predict for all other rows."""
    folder = job_folder(spark, "predict_country")
    served = Dataset(spark, data_dir).served()
    is_training = is_non_empty("country") & (
        F.col("updated_at") < timestamp_literal(train_before)
    )
    rules = save_table(train_rules(served.filter(is_training)), f"{folder}/rules")
    predictions = apply_rules(served.filter(~is_training), rules)
    predictions = save_table(predictions, f"{folder}/predictions")
    report = save_table(accuracy_report(predictions), f"{folder}/accuracy")
    log.info("Country model: %s", report.first().asDict())
    return predictions.drop("baseline_country")
