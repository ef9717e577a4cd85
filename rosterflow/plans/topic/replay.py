"""Replay a time range of the topic, for example after a faulty release."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.messages import decode
from rosterflow.schemas import POSITION_COLUMNS, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.sources.topics import Topic
from rosterflow.workspace import job_folder

DEFAULT_START = datetime(2024, 9, 18, tzinfo=UTC)
DEFAULT_END = datetime(2024, 9, 20, tzinfo=UTC)


def read_time_range(topic: Topic, start: datetime, end: datetime) -> DataFrame:
    """Return the messages a consumer would read by seeking to ``start`` and stopping at ``end``.

    As on a broker, each time resolves to the lowest offset with a timestamp at or after it. Late
    messages within the offset range are included, and adjacent ranges have no overlaps or gaps.
    """
    timestamp = F.col("msg_timestamp")
    offset = F.col("msg_offset")
    bounds = topic.read_since(start).groupBy("msg_partition")
    bounds = bounds.agg(
        F.min(offset), F.min(F.when(timestamp >= timestamp_literal(end), offset))
    ).collect()
    messages = topic.read_ranges(
        {
            partition: (from_offset, until_offset)
            for partition, from_offset, until_offset in bounds
        }
    )
    # The offsets imply this filter, but files that mix partitions can only be pruned by timestamp.
    return messages.filter(timestamp.isNull() | (timestamp < timestamp_literal(end)))


def replay(topic: Topic, start: datetime, end: datetime, table_path: str) -> DataFrame:
    """Decode a time range of the topic and overwrite the table at ``table_path``."""
    records = decode(read_time_range(topic, start, end))
    return save_table(
        records.select(*POSITION_COLUMNS, "msg_timestamp", *RECORD_FIELDS), table_path
    )


def replay_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Decode the messages in a time range into a separate table and return it."""
    topic = Dataset(spark, data_dir).topic()
    return replay(topic, start, end, job_folder(spark, "replay_time_range"))
