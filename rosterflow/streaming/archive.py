"""Archive every message byte for byte, to preserve it beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.times import utc_day
from rosterflow.settings import session_settings
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.folders import PARQUET_OPTIONS, PARQUET_SETTINGS
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.streaming.batches import StreamRun
from rosterflow.workspace import job_folder


def start_archiving(source: Topic, path: str, run: StreamRun) -> StreamingQuery:
    """Stream messages to ``path``, partitioned by topic and the UTC day of their timestamp.

    Spark's file sink is exactly-once across restarts, provided ``path`` and the checkpoint are kept
    together. The files include all message columns, so ``FolderTopic`` can read them as a topic.
    """
    messages = source.stream().withColumns(
        {"topic_name": F.col("topic"), "utc_day": utc_day("msg_timestamp")}
    )
    writer = run.writer(messages).format("parquet").options(**PARQUET_OPTIONS)
    with session_settings(messages.sparkSession, PARQUET_SETTINGS):
        return writer.partitionBy("topic_name", "utc_day").start(path)


def build_manifest(messages: DataFrame) -> DataFrame:
    """Compute counts and an order-independent checksum per topic and day, for comparing copies."""
    digest = F.conv(F.left(F.sha2("msg_value", 256), F.lit(8)), 16, 10).cast(
        "decimal(20)"
    )
    # With billions of messages in a day the sum exceeds 63 bits, so wrap it to avoid an overflow.
    checksum = F.sum(digest) % F.expr(f"{1 << 63}BD")
    return messages.groupBy("topic", utc_day("msg_timestamp").alias("utc_day")).agg(
        F.count("*").alias("messages"),
        F.count("msg_key").alias("keyed"),
        F.count_if(F.isnull("msg_value")).alias("null_values"),
        F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("value_bytes"),
        F.zeroifnull(checksum.cast("bigint")).alias("checksum"),
    )


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics into daily partitions and return the archive's manifest."""
    job_dir = job_folder(spark, "archive_topic")
    archive = FolderTopic(spark, f"{job_dir}/archive", name=None)
    source = Dataset(spark, data_dir).topic(name=None)
    start_archiving(
        source, archive.path, StreamRun(f"{job_dir}/checkpoint")
    ).awaitTermination()
    return build_manifest(archive.read())
