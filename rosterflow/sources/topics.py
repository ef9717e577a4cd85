"""Message topics backed by Kafka or by a directory of Parquet files with the same columns.

Both return rows with ``schemas.MESSAGE_SCHEMA``, so every job runs unchanged on either.
"""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rosterflow.functions.conditions import any_of
from rosterflow.functions.times import as_utc, timestamp_literal
from rosterflow.schemas import HEADERS_SCHEMA, MESSAGE_SCHEMA, PROFILE_TOPIC
from rosterflow.sources.folders import Folder, stream_files
from rosterflow.sources.tables import ParquetTable

# Maps the columns of Spark's Kafka source to their names in this library.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
    "key": "msg_key",
    "value": "msg_value",
}
MESSAGE_COLUMNS = tuple(KAFKA_COLUMNS.values())

# Maps each partition to its start (inclusive) and end (exclusive, or ``None`` for latest) offsets.
OffsetRanges = Mapping[int, tuple[int, int | None]]

KAFKA_EARLIEST_OFFSET = -2
KAFKA_LATEST_OFFSET = -1
# Spark's Kafka sink cannot set a record's timestamp, so this header stores it in microseconds.
TIME_HEADER = "produced_at"
# Split a large partition across several tasks, and a backlog across several micro-batches.
KAFKA_MESSAGES_PER_TASK = 1_000_000
KAFKA_BATCH_PER_CORE = 10_000_000
TIMESTAMP_TYPE_CREATE_TIME = 0
# The low 33 bits of monotonically_increasing_id() hold the row index within a partition.
OFFSETS_PER_WRITE = 1 << 33
# Up to this many offset ranges are checked linearly, since a binary search would save little.
MAX_LINEAR_SEARCH_RANGES = 8


class Topic(Protocol):
    """A replayable log of messages."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def read_since(self, start_time: date | datetime) -> DataFrame:
        """Read messages timestamped at or after ``start_time``, without scanning older ones."""

    def read_ranges(self, ranges: OffsetRanges) -> DataFrame:
        """Read messages in each partition's offset range, without scanning the rest."""

    def stream(self, offsets_df: DataFrame | None = None) -> DataFrame:
        """Stream messages from the earliest offsets, or from those in ``offsets_df``.

        ``offsets_df`` has the columns ``msg_partition`` and ``start_offset``. Unlisted partitions
        are read from their earliest offset.
        """

    def write(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish each row's ``msg_value`` with its ``msg_timestamp``. Raise on failure."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. With ``name=None`` it reads every topic in the directory.

    ``options`` are passed to Spark's file source, for example ``maxFilesPerTrigger``.
    """

    spark: SparkSession
    path: str
    name: str | None = PROFILE_TOPIC
    headers: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all messages in the directory as a batch DataFrame."""
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        reader = self.spark.read.schema(self._schema()).options(**self._options())
        return self._subscribed(reader.parquet(*paths))

    def read_since(self, start_time: date | datetime) -> DataFrame:
        """Read messages timestamped at or after ``start_time``."""
        return self.read().filter(
            F.col("msg_timestamp") >= timestamp_literal(start_time)
        )

    def read_ranges(self, ranges: OffsetRanges) -> DataFrame:
        """Read messages in the offset ranges, pushing the bounds down to the scan as literals."""
        return self.read().filter(_in_offset_ranges(ranges))

    def stream(self, offsets_df: DataFrame | None = None) -> DataFrame:
        """Stream messages from each file as it arrives."""
        messages = stream_files(
            self.spark, self.path, self._schema(), **self._options()
        )
        if offsets := _starting_offsets(offsets_df):
            in_range = _in_offset_ranges(
                {p: (start, None) for p, start in offsets.items()}
            )
            messages = messages.filter(
                in_range | ~F.col("msg_partition").isin(*offsets)
            )
        return self._subscribed(messages)

    def write(self, messages: DataFrame, label: str | None = None) -> None:
        """Append ``messages`` once per label, preserving any message columns already present.

        Missing columns are populated as a broker would. Each task writes one partition in row
        order, with offsets above those of all earlier writes, so sorted input gets the same
        partitions and offsets on every attempt.
        """
        log = ParquetTable(self.spark, self.path)
        row_index = F.monotonically_increasing_id().bitwiseAND(OFFSETS_PER_WRITE - 1)
        defaults = {
            "msg_partition": F.spark_partition_id(),
            "msg_offset": row_index + log.version() * OFFSETS_PER_WRITE,
            "msg_timestamp": F.current_timestamp(),
            "timestamp_type": F.lit(TIMESTAMP_TYPE_CREATE_TIME),
        }
        new_cols = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        if self.name is not None:
            new_cols["topic"] = F.lit(self.name)
        log.write(
            messages.withColumns(new_cols).to(StructType.fromDDL(self._schema())), label
        )

    def _schema(self) -> str:
        return f"{MESSAGE_SCHEMA}, {HEADERS_SCHEMA}" if self.headers else MESSAGE_SCHEMA

    def _options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", **self.options}

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(F.col("topic") == self.name)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's Kafka connector.

    ``options`` are passed to the connector and override those set here. Seeking requires an offset
    for every partition, so the partition count comes from the broker unless ``partitions`` is set.
    """

    spark: SparkSession
    servers: str
    name: str = PROFILE_TOPIC
    headers: bool = False
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return self._load(self.spark.read)

    def read_since(self, start_time: date | datetime) -> DataFrame:
        """Read messages timestamped at or after ``start_time``.

        Seeking by timestamp is safe because none of them reached the broker before that time.
        """
        messages = self._load(
            self.spark.read,
            startingTimestamp=str(int(as_utc(start_time).timestamp() * 1000)),
            startingOffsetsByTimestampStrategy="latest",
        )
        return messages.filter(F.col("msg_timestamp") >= timestamp_literal(start_time))

    def read_ranges(self, ranges: OffsetRanges) -> DataFrame:
        """Read messages in the offset ranges by seeking to each start offset."""
        if not ranges:
            return self.read().limit(0)
        starts = {p: start for p, (start, _) in ranges.items()}
        ends = {
            p: KAFKA_LATEST_OFFSET if end is None else end
            for p, (_, end) in ranges.items()
        }
        return self._load(
            self.spark.read,
            assign=json.dumps({self.name: list(ranges)}),
            startingOffsets=json.dumps({self.name: starts}),
            endingOffsets=json.dumps({self.name: ends}),
        )

    def stream(self, offsets_df: DataFrame | None = None) -> DataFrame:
        """Subscribe to the topic. An existing checkpoint overrides the starting offsets."""
        batch_size = KAFKA_BATCH_PER_CORE * self.spark.sparkContext.defaultParallelism
        options = {"maxOffsetsPerTrigger": str(batch_size)}
        if offsets := _starting_offsets(offsets_df):
            partitions = range(self.partitions or self._ask_for_partitions())
            all_offsets = {p: offsets.get(p, KAFKA_EARLIEST_OFFSET) for p in partitions}
            options["startingOffsets"] = json.dumps({self.name: all_offsets})
        return self._load(self.spark.readStream, **options)

    def write(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish the key, value, partition, timestamp and headers with at-least-once delivery.

        The broker assigns the offsets.
        """
        if "msg_timestamp" in messages.columns:
            headers = encode_int_headers(
                **{TIME_HEADER: F.unix_micros("msg_timestamp")}
            )
            if "headers" in messages.columns:
                headers = F.concat(F.coalesce("headers", F.array()), headers)
            messages = messages.withColumn("headers", headers)
        columns = {
            "msg_key": F.col("msg_key").alias("key"),
            "msg_value": F.col("msg_value").alias("value"),
            "msg_partition": F.col("msg_partition").cast("int").alias("partition"),
            "headers": F.col("headers"),
        }
        records = messages.select(
            *(columns[name] for name in columns if name in messages.columns)
        )
        options = {"kafka.acks": "all", **self._connection(), "topic": self.name}
        records.write.format("kafka").options(**options).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **overrides: str
    ) -> DataFrame:
        options = {
            **({} if "assign" in overrides else {"subscribe": self.name}),
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(KAFKA_MESSAGES_PER_TASK),
            "includeHeaders": "true",
            **overrides,
            **self._connection(),
        }
        produced_at = F.timestamp_micros(decode_int_header(TIME_HEADER))
        return (
            reader.format("kafka")
            .options(**options)
            .load()
            .withColumnsRenamed(KAFKA_COLUMNS)
            .withColumn("msg_partition", F.col("msg_partition").cast("bigint"))
            .withColumn("msg_timestamp", F.coalesce(produced_at, "msg_timestamp"))
            .select(*MESSAGE_COLUMNS, *(["headers"] if self.headers else []))
        )

    def _ask_for_partitions(self) -> int:
        """Fetch the partition count using the Kafka admin client bundled with the connector."""
        java_class = partial(getattr, self.spark._jvm)
        props = java_class("java.util.Properties")()
        for name, value in self._connection().items():
            if name.startswith("kafka."):
                props.setProperty(name.removeprefix("kafka."), value)
        with closing(
            java_class("org.apache.kafka.clients.admin.AdminClient").create(props)
        ) as admin:
            descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            return descriptions[self.name].partitions().size()


def encode_int_headers(**numbers: Column) -> Column:
    """Encode integer columns, such as a copied message's source offset, as message headers."""
    entries = (
        F.struct(
            F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in numbers.items()
    )
    return F.array(*entries).alias("headers")


def decode_int_header(key: str) -> Column:
    """Return the last integer that :func:`encode_int_headers` stored under ``key``, or null."""
    entry = F.try_element_at(
        F.filter("headers", lambda header: header["key"] == key), F.lit(-1)
    )
    return entry["value"].cast("string").try_cast("bigint")


def _starting_offsets(df: DataFrame | None) -> dict[int, int]:
    return (
        {} if df is None else dict(df.select("msg_partition", "start_offset").collect())
    )


def _in_offset_ranges(ranges: OffsetRanges) -> Column:
    """Build a predicate that matches messages within their partition's offset range.

    Spark evaluates it for every scanned row, and larger topics have more partitions, so it is a
    binary search over partitions. It uses plain comparisons so that Parquet can also skip pages.
    """

    def in_range(partition: int, start: int, end: int | None) -> Column:
        from_start = (F.col("msg_partition") == partition) & (
            F.col("msg_offset") >= start
        )
        return from_start if end is None else from_start & (F.col("msg_offset") < end)

    sorted_ranges = sorted(ranges.items())
    if len(sorted_ranges) <= MAX_LINEAR_SEARCH_RANGES:
        return any_of(
            [in_range(partition, *bounds) for partition, bounds in sorted_ranges]
        )
    middle = len(sorted_ranges) // 2
    lower = dict(sorted_ranges[:middle])
    upper = dict(sorted_ranges[middle:])
    is_lower = F.col("msg_partition") < min(upper)
    return (is_lower & _in_offset_ranges(lower)) | (
        ~is_lower & _in_offset_ranges(upper)
    )
