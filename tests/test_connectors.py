"""Tests for topics and for calls to the Kafka and Cassandra connectors.

No broker or database is started. Spark's readers and writers are mocked where they would load a
connector, so these tests verify formats, options and columns, not the connectors themselves.
"""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rosterflow.cli import open_table, open_topic
from rosterflow.plans.topic.replay import read_time_range
from rosterflow.sources.topics import (
    KAFKA_COLUMNS,
    FolderTopic,
    KafkaTopic,
    encode_int_headers,
)
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import rejects_table, start_upsert
from rosterflow.workspace import create_small_table
from tests.feeds import START, message, minute, record


@pytest.fixture
def connector_calls(monkeypatch, dataset_of):
    """Record each connector call as a (format, options, rows written) tuple."""
    rows = [message(4, record(city="Nice")), message(5, record()), message(6, "ping")]
    topic = dataset_of(topic_messages=rows).topic()
    kafka_names = {
        internal_name: kafka_name for kafka_name, internal_name in KAFKA_COLUMNS.items()
    }
    sources = {DataFrameReader: topic.read(), DataStreamReader: topic.stream()}
    calls = []

    def set_format(self, name):
        self.seen_format = name
        return self

    def set_options(self, **options):
        self.seen_options = options
        return self

    def load(self):
        calls.append((self.seen_format, self.seen_options, None))
        records = sources[type(self)].withColumnsRenamed(kafka_names)
        produced_at = F.when(
            F.col("offset") == 4, encode_int_headers(produced_at=F.lit(7))
        )
        return records.withColumns(
            {"partition": F.expr("int(partition)"), "headers": produced_at}
        )

    def save(self):
        rows = [row.asDict() for row in self._df.collect()]
        calls.append((self.seen_format, self.seen_options, rows))

    for cls in (*sources, DataFrameWriter):
        monkeypatch.setattr(cls, "format", set_format)
        monkeypatch.setattr(cls, "options", set_options)
    for cls in sources:
        monkeypatch.setattr(cls, "load", load)
    monkeypatch.setattr(DataFrameWriter, "save", save)
    return calls


def test_consumer_upserts_from_kafka_to_cassandra(spark, tmp_path, connector_calls):
    topic = open_topic(spark, "kafka://one:9092,two:9092/user_data?minPartitions=64")
    table = open_table(spark, "cassandra://people/profiles", ["email"])
    rejects = rejects_table(spark, str(tmp_path / "rejects"))
    start_upsert(
        topic, table, rejects, StreamRun(str(tmp_path / "checkpoint"))
    ).awaitTermination()

    source_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "user_data",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": str(10_000_000 * spark.sparkContext.defaultParallelism),
        "maxRecordsPerPartition": "1000000",
        "minPartitions": "64",
    }
    sink_options = {
        "keyspace": "people",
        "table": "profiles",
        "writetime": "write_micros",
    }
    expected_row = record() | {"write_micros": int(START.timestamp()) * 10**6}
    assert connector_calls == [
        ("kafka", source_options, None),
        ("org.apache.spark.sql.cassandra", sink_options, [expected_row]),
    ]
    assert [row.msg_value for row in rejects.read().collect()] == [b"ping"]


@pytest.mark.parametrize("query", ["", "?partitions=2"])
def test_kafka_seeks_to_starting_offsets(spark, connector_calls, monkeypatch, query):
    monkeypatch.setattr(KafkaTopic, "_ask_for_partitions", lambda _: 9 if query else 2)
    offsets_df = create_small_table(
        spark, [(1, 2**40), (7, 3)], "msg_partition bigint, start_offset bigint"
    )
    open_topic(spark, f"kafka://one:9092/user_data{query}").stream(offsets_df)
    starting_offsets = json.loads(connector_calls[0][1]["startingOffsets"])
    assert starting_offsets == {"user_data": {"0": -2, "1": 2**40}}


def test_replay_seeks_by_timestamp_then_reads_offset_ranges(spark, connector_calls):
    topic = KafkaTopic(spark, "one:9092")
    read_time_range(topic, START, minute(1))
    topic.read_ranges({3: (10, 20)})
    by_time, *by_offset = (options for _, options, _ in connector_calls)
    assert by_time["startingTimestamp"] == f"{START.timestamp():.0f}000"
    keys = "assign", "startingOffsets", "endingOffsets"
    requested = [
        [json.loads(options[key])["user_data"] for key in keys] for options in by_offset
    ]
    assert requested == [[[0], {"0": 5}, {"0": -1}], [[3], {"3": 10}, {"3": 20}]]
    assert all("subscribe" not in options for options in by_offset)


def test_kafka_write_sets_produced_at_header_and_requires_acks(spark, connector_calls):
    topic = KafkaTopic(spark, "one:9092")
    topic.write(topic.read().orderBy("msg_offset").select("msg_timestamp", "msg_value"))
    options = {
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "one:9092",
        "topic": "user_data",
    }
    assert connector_calls[-1][:2] == ("kafka", options)
    with_header, _, without_header = connector_calls[-1][2]
    broker_timestamp = f"{START.timestamp():.0f}000000".encode()
    assert with_header["headers"] == [("produced_at", b"7")]
    assert without_header == {
        "value": b"ping",
        "headers": [("produced_at", broker_timestamp)],
    }


def test_folder_topic_assigns_unique_increasing_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert topic.read().count() == 0
    for start, label in ((0, "a"), (0, "a"), (10, "b")):
        batch_df = spark.range(start, start + 10, numPartitions=2)
        topic.write(batch_df.selectExpr("binary(string(id)) AS msg_value"), label)

    stored = topic.read().orderBy("msg_partition", "msg_offset").collect()
    expected_values = [*range(5), *range(10, 15), *range(5, 10), *range(15, 20)]
    assert [int(row.msg_value) for row in stored] == expected_values
    assert len({(row.msg_partition, row.msg_offset) for row in stored}) == 20
    assert {(row.topic, row.msg_key) for row in stored} == {("user_data", None)}
