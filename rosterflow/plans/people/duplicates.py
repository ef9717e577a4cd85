"""Detect served rows that are likely the same person under two emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.records import fingerprint
from rosterflow.operators.edit_join import find_similar_pairs, drop_singleton_groups
from rosterflow.plans.people.identities import ADDRESS_FIELDS, normalise_identities
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

MAX_NAME_EDITS = 2
NAME_SALT_BUCKETS = 256


def find_likely_duplicates(
    served: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Pair the emails that have the same address and names within edit distance ``max_edits``.

    Names are deduplicated before matching, and only then joined back to emails. The rows of each
    name are salted, so the join for a very common name is spread across many tasks.
    """
    people = normalise_identities(served).filter("is_complete")
    salted = people.withColumn("address", fingerprint(ADDRESS_FIELDS)).select(
        "address.*",
        "full_name",
        "email",
        F.pmod(F.hash("email"), F.lit(NAME_SALT_BUCKETS)).alias("salt"),
    )
    address_key = ["high", "low"]
    candidates = stage(drop_singleton_groups(salted, address_key))

    names = candidates.select(*address_key, "full_name").distinct()
    exact_matches = names.selectExpr(
        *address_key, "full_name AS text_a", "full_name AS text_b", "0 AS distance"
    )
    name_pairs = find_similar_pairs(
        names, address_key, "full_name", max_edits
    ).unionByName(exact_matches)

    left = candidates.selectExpr(*address_key, "full_name AS text_a", "email AS first")
    right = candidates.selectExpr(
        *address_key, "full_name AS text_b", "salt", "email AS second"
    )
    return (
        name_pairs.join(right.drop("second").distinct(), [*address_key, "text_b"])
        .join(left, [*address_key, "text_a"])
        .join(right, [*address_key, "text_b", "salt"])
        .filter("distance > 0 OR first < second")
        .select(
            F.least("first", "second").alias("email_a"),
            F.greatest("first", "second").alias("email_b"),
            F.col("distance").alias("name_distance"),
        )
    )


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of served rows with the same address and nearly the same name."""
    return find_likely_duplicates(Dataset(spark, data_dir).served())
