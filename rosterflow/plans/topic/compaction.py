"""Compact the unkeyed topic into a keyed topic with one message per email to speed up replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.keyed import latest_per_key
from rosterflow.operators.messages import decode_keyed
from rosterflow.operators.sliced_window import SlicedWindow, sum_before
from rosterflow.schemas import MESSAGE_ORDER, PROFILE_TOPIC
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.topics import (
    FolderTopic,
    Topic,
    decode_int_header,
    encode_int_headers,
)
from rosterflow.workspace import job_folder, staging_area

COMPACTED_TOPIC = f"{PROFILE_TOPIC}_compacted"
DEFAULT_PARTITIONS = 64


def compact(
    messages: DataFrame, target: Topic, partitions: int = DEFAULT_PARTITIONS
) -> None:
    """Write the latest message per email to the new topic ``target``, keyed by email.

    Messages are hash-partitioned by key. Offsets in each partition start at 0 and follow message
    order, so positions are deterministic. Headers record the source partition and offset.
    """
    if partitions < 1:
        raise ValueError("A topic needs at least one partition")
    keyed = decode_keyed(messages.select(*MESSAGE_ORDER, "msg_value"), ["email"])
    latest = latest_per_key(keyed, ["email"], MESSAGE_ORDER).withColumn(
        "new_partition", F.pmod(F.xxhash64("email"), F.lit(partitions))
    )
    with staging_area(messages.sparkSession) as stage:
        compacted = stage(latest)
        window = SlicedWindow.fit(compacted, ["new_partition"], MESSAGE_ORDER)
        target.write(
            window.scan(compacted, new_offset=sum_before(F.lit(1))).select(
                encode_int_headers(
                    source_partition=F.col("msg_partition"),
                    source_offset=F.col("msg_offset"),
                ),
                F.col("new_partition").alias("msg_partition"),
                F.col("new_offset").alias("msg_offset"),
                "msg_timestamp",
                F.col("email").cast("binary").alias("msg_key"),
                "msg_value",
            )
        )


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a topic compacted by email and return each message's source and new positions."""
    folder = job_folder(spark, "compact_topic", per_run=True)
    target = FolderTopic(spark, folder, COMPACTED_TOPIC, headers=True)
    compact(Dataset(spark, data_dir).topic().read(), target)
    return target.read().select(
        F.col("msg_key").cast("string").alias("email"),
        "msg_timestamp",
        decode_int_header("source_partition").alias("source_partition"),
        decode_int_header("source_offset").alias("source_offset"),
        F.sha2("msg_value", 256).alias("value_sha256"),
        F.col("msg_partition").cast("int").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
    )
