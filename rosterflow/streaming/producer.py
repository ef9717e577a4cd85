"""The streaming producer and the end-to-end pipeline from landed responses to the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.messages import decode_lossless
from rosterflow.operators.responses import LEGACY_SPACING, SINGLE_SPACING, Spacing
from rosterflow.plans.producer.publish import (
    accepted_messages,
    publish_valid,
    quarantine_table,
    rejected_responses,
    screen_responses,
)
from rosterflow.schemas import VALUE_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import Journal, ParquetTable, Sink
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.streaming.batches import StreamRun, drop_seen_rows
from rosterflow.streaming.ingest import profile_table, rejects_table, start_upsert
from rosterflow.workspace import cached, job_folder


def handled_requests_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of processed requests that the streaming producer deduplicates against."""
    return Journal(spark, path, "request_id bigint, fetched_at timestamp")


def start_publishing(
    responses: DataFrame,
    topic: Topic,
    quarantine: Sink,
    handled_requests: ParquetTable,
    run: StreamRun,
    spacing: Spacing = SINGLE_SPACING,
) -> StreamingQuery:
    """Publish or quarantine each request once, even if its response lands multiple times."""

    def publish_batch(batch: DataFrame, label: str) -> None:
        with cached(screen_responses(batch, spacing)) as df:
            new_responses = drop_seen_rows(
                df, handled_requests, ["request_id"], "fetched_at", label
            )
            topic.write(accepted_messages(new_responses), label)
            quarantine.write(rejected_responses(new_responses), label)
            requests = new_responses.select("request_id", "fetched_at")
            handled_requests.write(requests.sortWithinPartitions("fetched_at"), label)

    return run.start(responses, publish_batch)


def publish_and_ingest(
    responses: DataFrame,
    topic: Topic,
    quarantine: Sink,
    table: Sink,
    rejects: Sink,
    checkpoint: str,
    spacing: Spacing = LEGACY_SPACING,
) -> None:
    """Run the producer on a table of responses, and then the consumer until it has caught up."""
    publish_valid(responses, topic, quarantine, spacing, in_order=True)
    start_upsert(topic, table, rejects, StreamRun(checkpoint)).awaitTermination()


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing folder and publish each valid response once; return the messages."""
    folder = job_folder(spark, "stream_publish")
    topic = FolderTopic(spark, f"{folder}/topic")
    start_publishing(
        Dataset(spark, data_dir).response_stream(),
        topic,
        quarantine_table(spark, f"{folder}/quarantine"),
        handled_requests_table(spark, f"{folder}/handled"),
        StreamRun(f"{folder}/checkpoint"),
    ).awaitTermination()
    return decode_lossless(topic.read())


def responses_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed responses and upsert them into a table keyed by email; return the table."""
    folder = job_folder(spark, "responses_to_table", per_run=True)
    table = profile_table(spark, f"{folder}/profiles")
    publish_and_ingest(
        Dataset(spark, data_dir).responses(),
        FolderTopic(spark, f"{folder}/topic"),
        quarantine_table(spark, f"{folder}/quarantine"),
        table,
        rejects_table(spark, f"{folder}/rejects"),
        f"{folder}/checkpoint",
    )
    return table.read().select("email", *VALUE_FIELDS)
