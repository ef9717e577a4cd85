"""Detect bursts of writes to the same email, which indicate retry loops and hot keys."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.messages import decode_keyed
from rosterflow.operators.sessions import merge_sessions, aggregate_partial_sessions
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import KeyedTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun, require_same_stream
from rosterflow.workspace import job_folder

SESSION_GAP = timedelta(minutes=30)
MIN_MESSAGES = 3
BURST_SCHEMA = "email string, first_at timestamp, last_at timestamp, messages bigint, value_bytes bigint"


class BurstTable:
    """Sessions per email, in which consecutive messages are at most ``gap`` apart.

    Each batch writes only its own partial sessions, and the table merges adjacent ones. Sessions
    are never closed, so an arbitrarily late message can still extend one or merge two.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        self._max_pause = gap
        merge_fn = partial(merge_sessions, key=["email"], gap=gap)
        self._runs = KeyedTable(spark, path, BURST_SCHEMA, merge_fn)

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that sessionizes the messages in ``topic``."""
        messages = decode_keyed(topic.stream(), ["email"])
        sizes = messages.select(
            "email", "msg_timestamp", F.octet_length("msg_value").alias("size")
        )
        return run.start(sizes, self.write)

    def read(self, min_messages: int = MIN_MESSAGES) -> DataFrame:
        """Return the sessions with at least ``min_messages`` messages."""
        return self._runs.read().filter(F.col("messages") >= min_messages)

    def write(self, df: DataFrame, label: str) -> None:
        """Sessionize and upsert a batch with ``email``, ``msg_timestamp`` and ``size`` columns."""
        require_same_stream(self._runs, label)
        sums = {"messages": F.lit(1), "value_bytes": F.col("size")}
        sessions = aggregate_partial_sessions(
            df, ["email"], "msg_timestamp", self._max_pause, sums
        )
        self._runs.write(sessions, label)


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least three messages to one email and return the final bursts."""
    job_dir = job_folder(spark, "stream_update_bursts")
    bursts = BurstTable(spark, f"{job_dir}/bursts")
    topic = Dataset(spark, data_dir).topic()
    bursts.start(topic, StreamRun(f"{job_dir}/checkpoint")).awaitTermination()
    return bursts.read()
