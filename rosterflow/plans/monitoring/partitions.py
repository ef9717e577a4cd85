"""Audit topic partitions for skew, offset gaps and out-of-order messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.times import micros, micros_between, whole_millis
from rosterflow.operators.sliced_window import SlicedWindow, max_before
from rosterflow.sources.dataset import Dataset

LATENESS_THRESHOLD = timedelta(minutes=10)
# Offsets are unique within a partition, so a block of offsets has a bounded number of messages.
OFFSET_BLOCK_BITS = 16


def audit_partitions(
    messages: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Return one row per topic and partition, with its size, offset gaps and late messages.

    A message's lateness is how far its timestamp lags the maximum timestamp at earlier offsets
    in its partition. That is the delay a watermark would have to allow for.
    """
    partition_keys = ["topic", "msg_partition"]
    with_size = messages.select(
        *partition_keys,
        "msg_offset",
        "msg_timestamp",
        F.octet_length("msg_value").alias("size")
    )
    block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS)
    with_running_max = SlicedWindow.in_blocks(
        partition_keys, ["msg_offset"], block
    ).scan(
        with_size,
        previous_offset=max_before(F.col("msg_offset")),
        clock=max_before(F.col("msg_timestamp")),
    )
    gap_size = F.zeroifnull(F.col("msg_offset") - F.col("previous_offset") - 1)
    lateness = F.greatest(micros_between("msg_timestamp", "clock"), F.lit(0))
    metrics = {
        "value_bytes": F.sum(F.zeroifnull("size")),
        "first_offset": F.min("msg_offset"),
        "last_offset": F.max("msg_offset"),
        "gaps": F.count_if(gap_size > 0),
        "missing_offsets": F.sum(gap_size),
        "late_messages": F.count_if(lateness > micros(lateness_threshold)),
        "max_lateness_ms": whole_millis(F.max(lateness)),
    }
    audit = with_running_max.groupBy(*partition_keys).agg(
        F.count("*").alias("messages"),
        *(value.alias(name) for name, value in metrics.items())
    )
    topic_share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic")
    )
    return audit.select(
        *partition_keys, "messages", topic_share.alias("topic_share"), *metrics
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every topic partition for skew, offset gaps and out-of-order messages."""
    return audit_partitions(Dataset(spark, data_dir).topic(name=None).read())
