"""Evaluate candidate primary keys for the serving table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.records import fingerprint, has_key
from rosterflow.schemas import RECORD_FIELDS
from rosterflow.sources.dataset import Dataset

CANDIDATE_KEYS = (
    ("email",),
    ("full_name",),
    ("email", "full_name"),
    ("full_name", "location", "city", "country"),
    ("latitude", "longitude"),
)


def compare_keys(
    archive: DataFrame, candidates: Sequence[Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """For each candidate key, count the records a table with that key would reject or overwrite.

    ``conflicting_keys`` counts the key values shared by records with different content, and
    ``largest_key`` is the maximum number of records with the same key value.
    """
    fingerprints = {
        f"key_{index}": F.when(has_key(key), fingerprint(key))
        for index, key in enumerate(candidates)
    }
    key_stats = (
        archive.withColumns(
            {**fingerprints, "content": fingerprint(RECORD_FIELDS)["high"]}
        )
        .select("record_id", "content", *fingerprints)
        .distinct()
        .select(
            "content", F.posexplode(F.array(*fingerprints)).alias("candidate_no", "key")
        )
        .groupBy("candidate_no", "key.high", "key.low")
        .agg(
            F.count("*").alias("records"),
            (F.min("content") != F.max("content")).alias("conflicts"),
        )
    )
    # Zero-count placeholder rows ensure every candidate is reported, even for an empty archive.
    placeholders = archive.sparkSession.range(len(candidates)).toDF("candidate_no")
    candidate_names = F.lit([",".join(key) for key in candidates])
    has_valid_key = F.isnotnull("high")
    record_count = F.zeroifnull("records")
    return (
        key_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(candidate_names[F.col("candidate_no").cast("int")].alias("candidate"))
        .agg(
            F.sum(F.when(~has_valid_key, record_count).otherwise(0)).alias("rejected"),
            F.count_if(has_valid_key).alias("distinct_keys"),
            F.sum(F.when(has_valid_key, record_count - 1).otherwise(0)).alias(
                "overwritten"
            ),
            F.count_if(has_valid_key & F.col("conflicts")).alias("conflicting_keys"),
            F.max(F.when(has_valid_key, record_count).otherwise(0)).alias(
                "largest_key"
            ),
        )
    )


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five candidate primary keys by rejected records, overwrites and key skew."""
    return compare_keys(Dataset(spark, data_dir).archive())
