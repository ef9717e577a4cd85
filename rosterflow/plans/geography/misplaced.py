"""Detect invalid or implausible coordinates, which are not validated at ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.geo import at_origin, distance_km, has_valid_coordinates
from rosterflow.operators.quantiles import exact_percentiles
from rosterflow.schemas import COORDINATES
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

CITY_KEY = ("country", "city")
MIN_CITY_PROFILES = 5
MAX_DISTANCE_KM = 100.0


def _coordinate_error() -> Column:
    """Return the row-level validation error for the coordinates, or null if there is none."""
    is_missing = " OR ".join(f"{axis} IS NULL OR isnan({axis})" for axis in COORDINATES)
    return (
        F.when(F.expr(is_missing), "missing")
        .when(~has_valid_coordinates(), "out_of_range")
        .when(at_origin(), "zero")
    )


def compute_city_centres(
    profiles: DataFrame, min_profiles: int = MIN_CITY_PROFILES
) -> DataFrame:
    """Compute the lower median of each coordinate for every city with enough valid profiles.

    Medians are robust to the outliers being detected.
    """
    valid = profiles.filter(_coordinate_error().isNull()).dropna(subset=list(CITY_KEY))
    unpivoted = valid.unpivot(list(CITY_KEY), list(COORDINATES), "axis", "degrees")
    medians = exact_percentiles(
        unpivoted, [*CITY_KEY, "axis"], "degrees", {"median": 50}
    )
    centre_columns = (
        F.expr(f"max(IF(axis = '{axis}', median, NULL)) AS centre_{axis}")
        for axis in COORDINATES
    )
    return (
        medians.filter(F.col("values") >= min_profiles)
        .groupBy(*CITY_KEY)
        .agg(*centre_columns)
    )


def find_misplaced(
    profiles: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return profiles whose coordinates are missing, out of range, zero or far from their city."""
    distance = F.when(
        F.isnull("fault"), distance_km("centre_latitude", "centre_longitude")
    )
    is_far = F.col("distance_km") > max_distance_km
    return (
        profiles.withColumn("fault", _coordinate_error())
        .join(stage(compute_city_centres(profiles)), list(CITY_KEY), "left")
        .withColumn("distance_km", distance)
        .withColumn("problem", F.coalesce("fault", F.when(is_far, "far_from_city")))
        .filter(F.isnotnull("problem"))
        .select("email", *CITY_KEY, "problem", "distance_km")
    )


def misplaced_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag served coordinates that are missing, zero, out of range or far from their city."""
    return find_misplaced(Dataset(spark, data_dir).served())
