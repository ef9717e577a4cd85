"""Call the profile service and write its raw responses to a landing table before parsing.

Each call returns a different profile, so a response cannot be fetched again. Downstream steps read
the landing table and can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.responses import (
    SINGLE_SPACING,
    Spacing,
    is_valid,
    with_first_profile,
)
from rosterflow.plans.producer.publish import publish_valid
from rosterflow.schemas import LANDED_SCHEMA
from rosterflow.sources.http import HttpSource
from rosterflow.sources.tables import ParquetTable, new_label
from rosterflow.sources.topics import Topic

REQUESTS_PER_RUN = 5


def plan_requests(
    spark: SparkSession,
    runs: int = 1,
    first_run: int = 0,
    per_run: int = REQUESTS_PER_RUN,
) -> DataFrame:
    """Generate the ``request_id`` and ``run_id`` of each request in consecutive producer runs."""
    requests = spark.range(first_run * per_run, (first_run + runs) * per_run)
    return requests.selectExpr("id AS request_id", f"id div {per_run} AS run_id")


def landing_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the landing table of raw responses at ``path``."""
    return ParquetTable(spark, path, LANDED_SCHEMA)


def land_responses(
    requests: DataFrame, service: HttpSource, landing: ParquetTable
) -> None:
    """Send the requests that have no response in ``landing`` yet, and append the responses."""
    if landing.version():
        requests = requests.join(
            landing.read().select("request_id"), "request_id", "left_anti"
        )
    landing.write(service.fetch(requests), new_label())


def build_landing_manifest(responses: DataFrame) -> DataFrame:
    """Return each landed response's HTTP status and the byte length and SHA-256 of its body."""
    binary_body = F.coalesce("raw_body", F.col("body").cast("binary"))
    return responses.select(
        "request_id",
        "run_id",
        "http_status",
        F.octet_length(binary_body).cast("bigint").alias("body_bytes"),
        F.sha2(binary_body, 256).alias("body_sha256"),
    )


def fetch_and_publish(
    requests: DataFrame,
    service: HttpSource,
    landing: ParquetTable,
    topic: Topic,
    quarantine: ParquetTable,
    spacing: Spacing = SINGLE_SPACING,
) -> None:
    """Run the producer end to end: fetch, land, flatten and publish.

    Each batch is published before its quarantine write, so an earlier batch with no quarantine
    entry was interrupted by a failure and is completed by this run.
    """
    land_responses(requests, service, landing)
    for label in sorted(landing.labels() - quarantine.labels()):
        publish_valid(landing.written(label), topic, quarantine, spacing, label)


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the requests to retry because their response had no valid profile.

    The HTTP status is ignored. A valid body is published regardless of status, so retrying it
    would publish a second profile for the same request.
    """
    invalid = with_first_profile(responses).filter(~is_valid())
    return invalid.select("request_id", "run_id").distinct()
