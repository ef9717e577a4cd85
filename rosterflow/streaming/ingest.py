"""The consumer: decode the topic and load it into a table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.records import has_key
from rosterflow.operators.keyed import latest_per_key
from rosterflow.operators.messages import decode
from rosterflow.operators.offset_ranges import committed_offsets
from rosterflow.schemas import (
    MESSAGE_ORDER,
    MESSAGE_ORDER_SCHEMA,
    POSITION_COLUMNS,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    VALUE_FIELDS,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import KeyedTable, ParquetTable, Sink
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun
from rosterflow.workspace import cached, job_folder

INGESTED_SCHEMA = f"{RECORD_SCHEMA}, {MESSAGE_ORDER_SCHEMA}"
REJECT_SCHEMA = f"{MESSAGE_ORDER_SCHEMA}, msg_value binary"


def record_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table with one row per message."""
    return ParquetTable(spark, path, INGESTED_SCHEMA)


def keep_latest_message(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a table merge function that keeps the latest message per ``key``."""
    return partial(latest_per_key, key=key, order=MESSAGE_ORDER)


def profile_table(
    spark: SparkSession, path: str, key: Sequence[str] = ("email",)
) -> KeyedTable:
    """Return a table in which the latest message per key overwrites the entire row."""
    return KeyedTable(spark, path, INGESTED_SCHEMA, keep_latest_message(key))


def rejects_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of raw messages without a key. Replaying the topic adds no duplicates."""
    return KeyedTable(spark, path, REJECT_SCHEMA, lambda df: df.distinct())


def start_append(
    topic: Topic, table: Sink, run: StreamRun, starting_offsets: DataFrame | None = None
) -> StreamingQuery:
    """Append the nine record fields, timestamp and position of every message to ``table``."""
    records = decode(topic.stream(starting_offsets)).select(
        *RECORD_FIELDS, *MESSAGE_ORDER
    )
    return run.start(records, table.write)


def start_upsert(
    topic: Topic,
    table: Sink,
    rejects: Sink,
    run: StreamRun,
    key: Sequence[str] = ("email",),
) -> StreamingQuery:
    """Upsert messages into a ``table`` keyed by ``key``; route those without one to ``rejects``."""
    records = decode(topic.stream()).select(
        *RECORD_FIELDS,
        *MESSAGE_ORDER,
        F.when(~has_key(key), F.col("msg_value")).alias("msg_value"),
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        with cached(batch) as df:
            table.write(df.filter(has_key(key)).drop("msg_value"), label)
            rejects.write(
                df.filter(~has_key(key)).select(*MESSAGE_ORDER, "msg_value"), label
            )

    return run.start(records, upsert_batch)


def start_takeover(
    topic: Topic, offset_log: DataFrame, table: Sink, run: StreamRun
) -> StreamingQuery:
    """Resume appending from the committed offsets in another consumer's ``offset_log``.

    The starting offsets are saved in the new checkpoint, so a restart never reads the log again.
    """
    offsets_table = ParquetTable(
        offset_log.sparkSession,
        f"{run.checkpoint}/starting_offsets",
        "msg_partition bigint, start_offset bigint",
    )
    offsets_table.write(committed_offsets(offset_log), label="takeover")
    return start_append(topic, table, run, offsets_table.read())


def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from its earliest offsets into a table; return one row per message."""
    folder = job_folder(spark, "ingest_append")
    table = record_table(spark, f"{folder}/records")
    topic = Dataset(spark, data_dir).topic()
    start_append(topic, table, StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return table.read().select(*POSITION_COLUMNS, *RECORD_FIELDS)


def ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table keyed by email; return each email's latest message."""
    folder = job_folder(spark, "ingest_upsert")
    table = profile_table(spark, f"{folder}/profiles")
    rejects = rejects_table(spark, f"{folder}/rejects")
    topic = Dataset(spark, data_dir).topic()
    start_upsert(
        topic, table, rejects, StreamRun(f"{folder}/checkpoint")
    ).awaitTermination()
    return table.read().select("email", *VALUE_FIELDS, *MESSAGE_ORDER)


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a stopped consumer's last committed offsets; return the ingested records."""
    folder = job_folder(spark, "resume_from_offsets")
    table = record_table(spark, f"{folder}/records")
    dataset = Dataset(spark, data_dir)
    run = StreamRun(f"{folder}/checkpoint")
    start_takeover(dataset.topic(), dataset.offset_log(), table, run).awaitTermination()
    return table.read().select(*POSITION_COLUMNS, *RECORD_FIELDS)
