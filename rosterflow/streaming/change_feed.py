"""Derive a change data capture (CDC) feed from a stream of full profile records."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.records import differing_fields
from rosterflow.operators.keyed import latest_per_key
from rosterflow.operators.messages import decode_keyed
from rosterflow.operators.sliced_window import (
    SlicedWindow,
    last_before,
    aggregate_over_key,
)
from rosterflow.schemas import (
    MESSAGE_ORDER,
    MESSAGE_ORDER_SCHEMA,
    POSITION_COLUMNS,
    RECORD_FIELDS,
    VALUE_FIELDS,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import Journal, KeyedTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import INGESTED_SCHEMA, keep_latest_message
from rosterflow.workspace import job_folder, staging_area

WRITE_SCHEMA = f"{INGESTED_SCHEMA}, is_served boolean, row_count bigint"
FEED_COLUMNS = (
    *POSITION_COLUMNS,
    "email",
    "msg_timestamp",
    "change_type",
    "changed_fields",
)
FEED_SCHEMA = f"{MESSAGE_ORDER_SCHEMA}, email string, change_type string, changed_fields string, revision int"


class ChangeFeed:
    """Compares each message with the previous write: an earlier message or the ``served`` row.

    A late message can fall between two others and change the later one's predecessor. All messages
    are therefore stored in a history table, and each batch also updates or retracts the entries of
    the messages that directly follow its own. The history is read only for emails with late
    messages. Other emails need only their latest message and their serving table row, which the
    first batch copies. Both are looked up by email, so a small batch reads little data regardless
    of table size.

    The aggregation that finds each email's latest message also counts its messages, which
    identifies hot keys without rescanning the batch.
    """

    def __init__(self, served: DataFrame, folder: str):
        spark = served.sparkSession
        self._served = served
        self._history = Journal(
            spark, f"{folder}/history", INGESTED_SCHEMA, sorted_by="email"
        )
        merge = partial(
            keep_latest_message(["email", "is_served"]), row_count=F.sum("row_count")
        )
        self._last_writes = KeyedTable(
            spark, f"{folder}/last", WRITE_SCHEMA, merge, "email"
        )
        keep_latest_revision = partial(
            latest_per_key, key=POSITION_COLUMNS, order=["revision"]
        )
        self._feed = KeyedTable(
            spark, f"{folder}/feed", FEED_SCHEMA, keep_latest_revision
        )

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start the streaming query that builds the feed from ``topic``."""
        records = decode_keyed(topic.stream()).select(*RECORD_FIELDS, *MESSAGE_ORDER)
        return run.start(records, self.write)

    def read(self) -> DataFrame:
        """Return one row per insert or update, with the names of the changed fields."""
        return (
            self._feed.read().filter(F.isnotnull("change_type")).select(*FEED_COLUMNS)
        )

    def write(self, records: DataFrame, label: str) -> None:
        """Update the feed from one micro-batch of decoded messages."""
        self._history.write(records, label)
        batch = self._history.written(label)
        messages = batch.withColumns({"is_served": F.lit(False), "row_count": F.lit(1)})
        with staging_area(records.sparkSession) as stage:
            if self._last_writes.has_earlier_rows(label):
                self._last_writes.write(messages, label)
                latest, neighbours = self._earlier_writes(batch, label, stage)
            else:
                served = self._served.withColumnRenamed("updated_at", "msg_timestamp")
                served = served.withColumn("is_served", F.lit(True))
                self._last_writes.write(_union(messages, served), label)
                latest, neighbours = served, batch.limit(0)
            # The latest writes have at most two rows per email, so they cannot cause skew.
            writes = _union(messages.withColumn("is_new", F.lit(True)), neighbours)
            neighbour_counts = neighbours.groupBy("email").agg(
                F.count("*").alias("row_count")
            )
            key_counts = _union(self._last_writes.written(label), neighbour_counts)
            window = SlicedWindow.fit(writes, ["email"], MESSAGE_ORDER, key_counts)
            entries = _build_feed_entries(_union(writes, latest), window)
            if not self._feed.has_earlier_rows(label):
                # An empty feed has no entries to retract.
                entries = entries.filter(F.isnotnull("change_type"))
            revision = F.lit(self._feed.version())
            self._feed.write_unique(entries.withColumn("revision", revision), label)

    def _earlier_writes(
        self, batch: DataFrame, label: str, stage: Callable
    ) -> tuple[DataFrame, DataFrame]:
        """Look up the latest writes for the batch's emails and the neighbours of late messages."""
        min_times = stage(
            batch.groupBy("email").agg(F.min("msg_timestamp").alias("first_new"))
        )
        latest = self._last_writes.lookup(min_times.select("email"), label).join(
            min_times, "email"
        )
        is_late = ~F.col("is_served") & (F.col("msg_timestamp") >= F.col("first_new"))
        latest = stage(latest.withColumn("is_late", is_late))
        late_keys = latest.filter("is_late").select("email", "first_new")
        if late_keys.isEmpty():
            return latest, batch.limit(0)

        history = self._history.lookup(late_keys.select("email"), label).join(
            late_keys, "email"
        )
        is_older = F.col("msg_timestamp") < F.col("first_new")
        predecessors = latest_per_key(
            history.filter(is_older), ["email"], MESSAGE_ORDER
        )
        # Messages are replayed after a lost checkpoint; deduplicate so each is compared only once.
        recent = history.filter(~is_older).join(
            batch, list(POSITION_COLUMNS), "left_anti"
        )
        neighbours = stage(
            _union(predecessors, recent.dropDuplicates(list(POSITION_COLUMNS)))
        )
        return latest.filter("NOT is_late"), neighbours


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _build_feed_entries(writes: DataFrame, window: SlicedWindow) -> DataFrame:
    """Build entries for new messages and their successors; a null change type is a retraction."""
    is_message = F.isnotnull("msg_offset")
    profile = F.struct(*VALUE_FIELDS, "is_new")
    with_previous = window.scan(
        writes.select("email", *MESSAGE_ORDER, profile.alias("current")),
        previous=last_before(F.col("current")),
        served_at=aggregate_over_key(
            F.max, F.when(~is_message, F.col("msg_timestamp"))
        ),
    )
    has_previous = F.isnotnull("previous")
    field_diff = F.when(
        has_previous, F.nullif(differing_fields("previous", "current"), F.lit(""))
    )
    change_type = F.when(~has_previous, "insert").when(
        F.isnotnull("changed_fields"), "update"
    )
    return (
        with_previous.filter(is_message)
        .filter("served_at IS NULL OR msg_timestamp >= served_at")
        .filter("current.is_new OR previous.is_new")
        .withColumn("changed_fields", field_diff)
        .withColumn("change_type", change_type)
        .select(*FEED_COLUMNS)
    )


def stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a feed of inserts and updates against the serving table; return the final feed."""
    folder = job_folder(spark, "stream_change_feed")
    dataset = Dataset(spark, data_dir)
    feed = ChangeFeed(dataset.served(), folder)
    feed.start(dataset.topic(), StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return feed.read()
