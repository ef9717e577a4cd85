"""Hourly health metrics for the profile service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import DAY, HOUR, floor_time, micros, utc_hour
from rosterflow.operators.quantiles import exact_percentiles
from rosterflow.operators.responses import is_valid, with_first_profile
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95}


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count each hour's requests by outcome and compute their exact latency percentiles.

    An hour without requests gets zero counts, since a lack of traffic is worth reporting.
    """
    requests = stage(
        with_first_profile(responses)
        .select(
            "request_id",
            utc_hour("fetched_at").alias("hour_start"),
            "elapsed_ms",
            F.col("http_status").between(200, 299).alias("succeeded"),
            is_valid().alias("is_valid"),
        )
        .distinct()
        .drop("request_id")
    )
    succeeded = F.col("succeeded")
    outcomes = {
        "requests": F.lit(True),
        "no_answer": succeeded.isNull(),
        "http_errors": ~succeeded,
        "unusable": succeeded & ~F.col("is_valid"),
    }
    counts = requests.groupBy("hour_start").agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    latencies = exact_percentiles(
        requests, ["hour_start"], "elapsed_ms", LATENCY_PERCENTILES
    )
    return (
        _build_hour_spine(requests)
        .join(counts, "hour_start", "left")
        .join(latencies.drop("values"), "hour_start", "left")
        .fillna(0, list(outcomes))
    )


def _build_hour_spine(requests: DataFrame) -> DataFrame:
    """Generate every hour from the first to the last, exploding by day to keep arrays small."""
    bounds = requests.agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    days = F.sequence(
        F.unix_micros(floor_time("first", DAY)),
        F.unix_micros("last"),
        F.lit(micros(DAY)),
    )
    hours = F.sequence("day", F.col("day") + micros(DAY - HOUR), F.lit(micros(HOUR)))
    return (
        bounds.withColumn("day", F.explode(days))
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_start", F.timestamp_micros("hour"))
        .filter("hour_start BETWEEN first AND last")
        .select("hour_start")
    )


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connection failures, HTTP errors, invalid responses and latency for every hour."""
    return compute_hourly_health(Dataset(spark, data_dir).responses())
