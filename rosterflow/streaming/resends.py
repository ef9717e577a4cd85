"""Deduplicate messages from at-least-once publishing.

Messages have no ID, so duplicates are identified by byte-identical payloads with timestamps in the
same UTC hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.times import utc_hour
from rosterflow.operators.messages import decode
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import Journal, ParquetTable
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.streaming.batches import StreamRun, drop_seen_rows
from rosterflow.workspace import cached, job_folder

DEDUP_KEY = ("digest", "hour_start")


def seen_payloads_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of payload digests already forwarded, by hour."""
    return Journal(spark, path, "digest binary, hour_start timestamp")


def start_deduplicating(
    source: Topic, target: Topic, seen_payloads: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Forward one message per deduplication key to ``target``, unchanged; skip null payloads.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a message to one task and,
    without a watermark, keep every digest in state. Here duplicates are reduced before the shuffle,
    and digests are stored in a table from which each batch reads only the hours it covers.
    """
    messages = (
        source.stream()
        .filter(F.isnotnull("msg_value"))
        .withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
        .withColumn("hour_start", utc_hour("msg_timestamp"))
    )

    def deduplicate_batch(batch: DataFrame, label: str) -> None:
        with cached(batch.dropDuplicates(list(DEDUP_KEY))) as deduplicated:
            unseen = drop_seen_rows(
                deduplicated, seen_payloads, DEDUP_KEY, "hour_start", label
            )
            target.write(unseen.drop(*DEDUP_KEY), label)
            seen_payloads.write(
                unseen.select(*DEDUP_KEY).sortWithinPartitions("hour_start"), label
            )

    return run.start(messages, deduplicate_batch)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic into a new topic; return one row per forwarded message."""
    folder = job_folder(spark, "stream_drop_resends")
    target = FolderTopic(spark, f"{folder}/topic")
    start_deduplicating(
        Dataset(spark, data_dir).topic(),
        target,
        seen_payloads_table(spark, f"{folder}/passed"),
        StreamRun(f"{folder}/checkpoint"),
    ).awaitTermination()
    return decode(target.read(), ["email"]).select(
        utc_hour("msg_timestamp").alias("hour_start"),
        F.sha2("msg_value", 256).alias("value_sha256"),
        "email",
        *POSITION_COLUMNS,
    )
