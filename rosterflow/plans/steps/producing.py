"""Producer pipeline steps, each returning one row per request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.messages import encode_record
from rosterflow.operators.responses import (
    LEGACY_SPACING,
    faults,
    flatten,
    full_name,
    is_valid,
    street_address,
    valid_profiles,
    with_first_profile,
)
from rosterflow.schemas import COORDINATES, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset


def _select_all_requests(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    profiles = with_first_profile(Dataset(spark, data_dir).responses())
    return profiles.select("request_id", *columns).dropDuplicates(["request_id"])


def _select_valid_requests(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    records = flatten(valid_profiles(Dataset(spark, data_dir).responses()))
    return records.select("request_id", *columns).dropDuplicates(["request_id"])


def parsed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response body is a JSON object and how many results it contains."""
    return _select_all_requests(
        spark, data_dir, "is_object", F.array_size("results").alias("n_results")
    )


def first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email of each response's first profile and the number of results dropped."""
    return _select_all_requests(
        spark,
        data_dir,
        F.isnotnull("result").alias("has_profile"),
        "email",
        F.greatest(F.array_size("results") - 1, F.lit(0)).alias("dropped_results"),
    )


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each valid profile's full name with both single and legacy spacing."""
    legacy_name = full_name(LEGACY_SPACING).alias("legacy_full_name")
    return _select_valid_requests(spark, data_dir, "full_name", legacy_name)


def street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each valid profile's street address with both single and legacy spacing."""
    legacy_address = street_address(LEGACY_SPACING).alias("legacy_location")
    return _select_valid_requests(spark, data_dir, "location", legacy_address)


def copied_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four string fields that are published unchanged."""
    return _select_all_requests(spark, data_dir, "gender", "city", "country", "email")


def postcodes_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postcode as its published JSON token: a number or a quoted string."""
    return _select_all_requests(
        spark, data_dir, F.to_json("postcode").alias("postcode_json")
    )


def numeric_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each profile's coordinates to doubles; non-numeric values become null."""
    return _select_all_requests(spark, data_dir, *COORDINATES)


def response_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response is valid and which JSON paths failed validation."""
    paths = F.array_join(F.sort_array(faults()["json_path"]), ",").alias("faulty_paths")
    return _select_all_requests(spark, data_dir, is_valid().alias("is_valid"), paths)


def flat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid profile into the nine record fields, casting the postcode to a string."""
    fields = (
        F.col(name).cast("string") if name == "postcode" else name
        for name in RECORD_FIELDS
    )
    return _select_valid_requests(spark, data_dir, *fields)


def encoded_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each valid profile to its published JSON payload."""
    return _select_valid_requests(
        spark, data_dir, encode_record().cast("string").alias("payload")
    )
