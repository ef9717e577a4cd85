"""Measure data loss from the serving table's integer postcode and 32-bit coordinate types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_values import as_int, is_string
from rosterflow.operators.responses import valid_profiles
from rosterflow.schemas import COORDINATES
from rosterflow.sources.dataset import Dataset


def measure_loss_by_country(responses: DataFrame) -> DataFrame:
    """Per country, count the postcodes that convert to null and find the maximum coordinate error.

    ``digits_only_lost`` counts postcodes lost only because they were quoted, for example to
    preserve a leading zero.
    """
    postcode = F.col("postcode")
    losses = valid_profiles(responses).select(
        "request_id",
        "country",
        as_int(postcode).isNull().alias("is_lost"),
        (is_string(postcode) & postcode.cast("string").rlike(r"\A[0-9]+\z")).alias(
            "is_digits"
        ),
        *(
            F.expr(f"abs({axis} - double(float({axis}))) AS {axis}_error")
            for axis in COORDINATES
        ),
    )
    return (
        losses.distinct()
        .groupBy("country")
        .agg(
            F.count("*").alias("profiles"),
            F.count_if("is_lost").alias("postcodes_lost"),
            F.count_if("is_digits").alias("digits_only_lost"),
            *(
                F.max(f"{axis}_error").alias(f"max_{axis}_error")
                for axis in COORDINATES
            ),
        )
    )


def round_trip_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure type conversion loss between the service and the serving table, by country."""
    return measure_loss_by_country(Dataset(spark, data_dir).responses())
