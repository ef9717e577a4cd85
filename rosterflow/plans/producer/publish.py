"""Publish profiles to the topic as JSON messages without keys.

An invalid response can stop the rest of its run (:func:`publish_until_failure`), be quarantined
(:func:`publish_valid`), or fail the whole job (:func:`publish_all_or_nothing`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.messages import (
    decode_lossless,
    decode,
    encode_record,
    payload_text,
)
from rosterflow.operators.responses import (
    LEGACY_SPACING,
    SINGLE_SPACING,
    Spacing,
    faults,
    flatten,
    passes_legacy_validation,
    is_valid,
    require_valid,
    with_first_profile,
)
from rosterflow.schemas import VALUE_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable, Sink, new_label
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.workspace import cached, job_folder, staging_area

FAULTS_SCHEMA = "faults array<struct<json_path: string, problem: string>>"
QUARANTINE_SCHEMA = (
    "request_id bigint, run_id bigint, fetched_at timestamp, http_status int, "
    f"body string, {FAULTS_SCHEMA}"
)


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of quarantined responses, with their raw bodies and validation errors."""
    return ParquetTable(spark, path, QUARANTINE_SCHEMA)


def stopped_runs_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of stopped runs, each with its failed request and validation errors."""
    return ParquetTable(
        spark, path, f"run_id bigint, failed_request bigint, {FAULTS_SCHEMA}"
    )


def screen_profiles(
    profiles: DataFrame, condition: Column, spacing: Spacing
) -> DataFrame:
    """Return one row per request, with a ``msg_value`` if its parsed response meets ``condition``.

    Rejected rows carry ``body`` and ``faults`` instead. Deduplication runs last so that the shuffle
    moves the small messages rather than the full response bodies.
    """
    accepted = F.col("accepted")
    screened = flatten(profiles.withColumn("accepted", condition), spacing).select(
        "request_id",
        "run_id",
        "fetched_at",
        "http_status",
        F.when(~accepted, F.col("body")).alias("body"),
        F.when(~accepted, faults()).alias("faults"),
        F.when(accepted, encode_record()).alias("msg_value"),
    )
    return screened.dropDuplicates(["request_id"])


def screen_responses(responses: DataFrame, spacing: Spacing) -> DataFrame:
    """Parse raw responses and apply :func:`screen_profiles`, accepting the valid ones."""
    return screen_profiles(with_first_profile(responses), is_valid(), spacing)


def accepted_messages(screened: DataFrame) -> DataFrame:
    """Return the messages of accepted requests, using the fetch time as the message timestamp."""
    accepted = screened.filter(F.isnotnull("msg_value"))
    return accepted.select(F.col("fetched_at").alias("msg_timestamp"), "msg_value")


def rejected_responses(screened: DataFrame) -> DataFrame:
    """Return the rejected responses as rows of ``QUARANTINE_SCHEMA``."""
    return screened.filter(F.isnull("msg_value")).drop("msg_value")


def publish_valid(
    responses: DataFrame,
    topic: Topic,
    quarantine: Sink,
    spacing: Spacing = SINGLE_SPACING,
    label: str | None = None,
    in_order: bool = False,
) -> None:
    """Publish every valid response and write the others to ``quarantine``.

    ``in_order`` adds the cost of a sort by ``request_id``. In a folder topic, messages with the
    same timestamp are then positioned in request order.
    """
    with cached(screen_responses(responses, spacing)) as screened:
        topic.write(
            accepted_messages(screened.sort("request_id") if in_order else screened),
            label,
        )
        quarantine.write(rejected_responses(screened), label)


def publish_all_or_nothing(
    responses: DataFrame, topic: Topic, spacing: Spacing = SINGLE_SPACING
) -> None:
    """Publish all responses, or fail before sending any if one of them is invalid."""
    profiles = require_valid(with_first_profile(responses))
    with staging_area(responses.sparkSession) as stage:
        topic.write(
            stage(accepted_messages(screen_profiles(profiles, F.lit(True), spacing)))
        )


def publish_until_failure(
    responses: DataFrame,
    topic: Topic,
    report: ParquetTable,
    spacing: Spacing = LEGACY_SPACING,
) -> None:
    """Publish each run's responses in order, stopping at the first that cannot be flattened.

    JSON nulls are allowed, except in the coordinates. Each stopped run is appended to ``report``.
    """
    label = new_label()
    with cached(
        screen_profiles(
            with_first_profile(responses), passes_legacy_validation(), spacing
        )
    ) as screened:
        first_failure = F.min(
            F.struct(F.col("request_id").alias("failed_request"), "faults")
        )
        stopped_runs = (
            rejected_responses(screened)
            .groupBy("run_id")
            .agg(first_failure.alias("first"))
        )
        report.write(stopped_runs.select("run_id", "first.*"), label)

        cutoffs = report.written(label).selectExpr(
            "run_id AS stopped_run", "failed_request"
        )
        at_or_after_failure = F.expr(
            "run_id = stopped_run AND request_id >= failed_request"
        )
        before_failure = screened.join(cutoffs, at_or_after_failure, "left_anti")
        topic.write(
            accepted_messages(before_failure.sortWithinPartitions("request_id")), label
        )


def republish(serving_df: DataFrame, topic: Topic) -> None:
    """Publish every row of a serving table, using ``updated_at`` as the message timestamp."""
    topic.write(
        serving_df.select("updated_at", encode_record()).toDF(
            "msg_timestamp", "msg_value"
        )
    )


def publish_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish like legacy producers, ending each run at its first failure; return the messages."""
    folder = job_folder(spark, "publish_profiles", per_run=True)
    topic = FolderTopic(spark, f"{folder}/topic")
    report = stopped_runs_table(spark, f"{folder}/stopped_runs")
    publish_until_failure(Dataset(spark, data_dir).responses(), topic, report)
    return decode_lossless(topic.read())


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid responses and quarantine the rest; return one outcome row per request."""
    folder = job_folder(spark, "publish_with_quarantine", per_run=True)
    topic = FolderTopic(spark, f"{folder}/topic")
    quarantine = quarantine_table(spark, f"{folder}/quarantine")
    publish_valid(Dataset(spark, data_dir).responses(), topic, quarantine)
    return list_publishing_outcomes(topic.read(), quarantine.read())


def list_publishing_outcomes(messages: DataFrame, quarantined: DataFrame) -> DataFrame:
    """List published messages with their fields and quarantined responses with their request ID."""
    rejected = quarantined.select(F.lit("quarantined").alias("outcome"), "request_id")
    published = decode_lossless(messages).withColumn("outcome", F.lit("published"))
    return rejected.unionByName(published, allowMissingColumns=True)


def republish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the serving table to a new topic; return each payload with its decoded fields."""
    topic = FolderTopic(spark, job_folder(spark, "republish_table", per_run=True))
    republish(Dataset(spark, data_dir).served(), topic)
    return decode(topic.read()).select(
        "email",
        *VALUE_FIELDS,
        F.array_join(F.json_object_keys(payload_text()), ",").alias("json_keys"),
        payload_text().alias("payload"),
    )
