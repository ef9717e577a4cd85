"""Parse and validate landed responses without publishing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_values import is_number
from rosterflow.operators.responses import (
    SINGLE_SPACING,
    Spacing,
    faults,
    flatten,
    is_valid,
    require_valid,
    with_every_profile,
    with_first_profile,
)
from rosterflow.schemas import PROFILE_PATHS, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder


def extract_first_profile(responses: DataFrame) -> DataFrame:
    """Return one row per request with its result count and the first result's twelve fields."""
    columns = [F.col("request_id"), F.array_size("results").alias("n_results")]
    for name in PROFILE_PATHS:
        if name == "postcode":
            columns.append(F.col(name).cast("string"))
            columns.append(is_number(F.col(name)).alias("postcode_is_number"))
        else:
            columns.append(F.col(name))
    return with_first_profile(responses).select(*columns).dropDuplicates(["request_id"])


def split_by_validity(
    responses: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split responses into valid and rejected DataFrames, adding ``faults`` to the rejected rows.

    With ``strict``, evaluating the valid DataFrame fails the job if any response is invalid.
    """
    profiles = with_first_profile(responses)
    valid = require_valid(profiles) if strict else profiles.filter(is_valid())
    rejected = profiles.filter(~is_valid()).select(
        *responses.columns, faults().alias("faults")
    )
    return valid.select(*responses.columns), rejected


def flatten_all_profiles(
    responses: DataFrame, spacing: Spacing = SINGLE_SPACING
) -> DataFrame:
    """Return one flat record per valid result in each response, with the postcode as a string."""
    profiles = flatten(with_every_profile(responses).filter(is_valid()), spacing)
    records = profiles.withColumn("postcode", F.col("postcode").cast("string"))
    key_cols = ["request_id", "result_index"]
    return records.select(*key_cols, *RECORD_FIELDS).dropDuplicates(key_cols)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first profile of each response into columns, with nulls for missing fields."""
    return extract_first_profile(Dataset(spark, data_dir).responses())


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of rejected responses, by request and JSON path."""
    _, rejected = split_by_validity(Dataset(spark, data_dir).responses())
    return rejected.select("request_id", F.inline("faults")).distinct()


def flatten_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid profiles to a table, including the unpublished results after the first."""
    profiles = flatten_all_profiles(Dataset(spark, data_dir).responses())
    return save_table(profiles, job_folder(spark, "flatten_all_results"))
