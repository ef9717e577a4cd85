"""Live counts over event-time windows.

These streaming aggregations keep one small state row per window and group. They set no watermark,
so a message is counted in its event-time window no matter how late it arrives.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.records import gender_counts
from rosterflow.functions.text import is_non_empty
from rosterflow.functions.times import utc_hour
from rosterflow.operators.keyed import latest_per_key
from rosterflow.operators.messages import decode
from rosterflow.settings import session_settings
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import KeyedTable
from rosterflow.streaming.batches import StreamRun
from rosterflow.workspace import job_folder

ALERT_MIN_MESSAGES = 10
ALERT_ABOVE_PERCENT = 10
# Every batch must commit one state store per partition, and the state here is small.
MAX_STATE_PARTITIONS = 32


class LiveCounts:
    """Materializes a streaming aggregation with a ``messages`` count per ``key`` as a table.

    Each batch upserts the new totals of the groups it updated. Totals only increase, so the
    maximum is the current value, and neither a replayed batch nor a lost checkpoint can cause
    double counting.
    """

    def __init__(self, counts: DataFrame, key: Sequence[str], path: str):
        self._counts = counts
        keep_max_count = partial(latest_per_key, key=key, order=["messages"])
        self._table = KeyedTable(
            counts.sparkSession, path, counts.schema, keep_max_count
        )

    def start(self, run: StreamRun) -> StreamingQuery:
        """Start updating the table."""
        spark = self._counts.sparkSession
        # The number of state partitions is read from the session config when the query starts.
        num_partitions = min(
            MAX_STATE_PARTITIONS, spark.sparkContext.defaultParallelism
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return run.start(self._counts, self._store, "update")

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _store(self, totals: DataFrame, label: str) -> None:
        # Ignore the label: Spark commits its state only if a replayed batch is recomputed.
        self._table.write_unique(totals)


def country_counts(messages: DataFrame) -> DataFrame:
    """Count messages per hour and country; malformed messages are counted under a null country."""
    return (
        decode(messages, ["country", "gender", "postcode"])
        .groupBy(utc_hour("msg_timestamp").alias("hour_start"), "country")
        .agg(
            F.count("*").alias("messages"),
            *gender_counts(),
            F.count_if(F.isnull("postcode")).alias("without_postcode"),
        )
    )


def error_windows(
    messages: DataFrame,
    min_messages: int = ALERT_MIN_MESSAGES,
    threshold_percent: float = ALERT_ABOVE_PERCENT,
) -> DataFrame:
    """Compute the fraction of messages with a missing or empty email per sliding window.

    Windows are one hour long and slide every 15 minutes. ``alert`` is true if the error rate
    exceeds ``threshold_percent`` and the window has at least ``min_messages`` messages.
    """
    total = F.count("*")
    invalid = F.count_if(~is_non_empty("email"))
    return (
        decode(messages, ["email"])
        .groupBy(
            F.window("msg_timestamp", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(
            total.alias("messages"),
            invalid.alias("bad_messages"),
            (invalid / total).alias("bad_share"),
            (
                (total >= min_messages) & (invalid * 100 > total * threshold_percent)
            ).alias("alert"),
        )
    )


def stream_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live counts of incoming profiles per hour and country; return the final counts."""
    folder = job_folder(spark, "stream_country_counts")
    counts = country_counts(Dataset(spark, data_dir).topic().stream())
    live_counts = LiveCounts(counts, ["hour_start", "country"], f"{folder}/counts")
    live_counts.start(StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return live_counts.read()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the rate of messages without an email key; return each window and its alert flag."""
    folder = job_folder(spark, "stream_error_alerts")
    windows = error_windows(Dataset(spark, data_dir).topic().stream())
    live_counts = LiveCounts(windows, ["window_start"], f"{folder}/windows")
    live_counts.start(StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return live_counts.read()
