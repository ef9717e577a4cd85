"""Reconcile a consumer's offset log with the messages that it should have read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.times import micros_between, utc_day
from rosterflow.operators.offset_ranges import with_coverage
from rosterflow.schemas import MESSAGE_ORDER
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

COMMIT_ORDER = ("committed_at", "checkpoint_id", "batch_id")
LAG_BLOCK_BITS = 16


def compute_daily_lag(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Count the unconsumed messages in each partition at the end of each day.

    Offsets have gaps and timestamps are out of order, so the backlog is counted from the messages.
    They are pre-aggregated into offset ranges that never cross a committed offset.
    """
    commits = stage(
        offset_log.filter(F.isnotnull("committed_at"))
        .groupBy("msg_partition", utc_day("committed_at").alias("utc_day"))
        .agg(F.max(F.struct(*COMMIT_ORDER, "until_offset")).alias("commit"))
    )
    range_counts = stage(
        _count_by_offset_range(
            messages, commits.select("msg_partition", "commit.until_offset")
        )
    )
    is_pending = F.expr(
        "stamped_on <= utc_day AND (committed_offset IS NULL OR run_start >= committed_offset)"
    )
    return (
        range_counts.join(
            _daily_committed_offsets(range_counts, commits), "msg_partition"
        )
        .groupBy("utc_day", "msg_partition", "committed_offset")
        .agg(
            F.sum(F.when(is_pending, F.col("messages")).otherwise(0)).alias("backlog"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_waiting"),
        )
    )


def _count_by_offset_range(messages: DataFrame, cuts: DataFrame) -> DataFrame:
    """Count each day's messages per block of offsets, splitting blocks at each ``until_offset``."""
    block = F.shiftright("until_offset", LAG_BLOCK_BITS).alias("block")
    # There is one boundary per partition and day, so these sets are small.
    offsets = F.collect_set("until_offset").alias("cuts")
    block_boundaries = cuts.groupBy("msg_partition", block).agg(offsets)
    lower_bound = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    return (
        messages.withColumn("block", F.shiftright("msg_offset", LAG_BLOCK_BITS))
        .join(block_boundaries, ["msg_partition", "block"], "left")
        .withColumn(
            "run_start", F.coalesce(lower_bound, F.shiftleft("block", LAG_BLOCK_BITS))
        )
        .groupBy(
            "msg_partition", "run_start", utc_day("msg_timestamp").alias("stamped_on")
        )
        .agg(F.count("*").alias("messages"), F.min("msg_timestamp").alias("oldest"))
    )


def _daily_committed_offsets(range_counts: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's last committed offset as of the end of each day that has messages."""
    days = [
        row["stamped_on"]
        for row in range_counts.select("stamped_on").distinct().collect()
    ]
    exploded_days = F.explode(F.lit(days).cast("array<date>"))
    date_spine = (
        range_counts.select("msg_partition")
        .distinct()
        .withColumn("utc_day", exploded_days)
    )
    latest_commit = F.max("commit").over(
        Window.partitionBy("msg_partition").orderBy("utc_day")
    )
    return (
        date_spine.unionByName(commits, allowMissingColumns=True)
        .withColumn("committed_offset", latest_commit["until_offset"])
        .filter(F.isnull("commit"))
        .drop("commit")
    )


def audit_consumption(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Group each partition's messages by how many committed batches read them.

    ``times_read`` is 0 for messages that were skipped or not yet consumed, and above 1 where a lost
    checkpoint caused a replay. Wait time is measured up to the first commit.
    """
    committed = offset_log.filter(F.isnotnull("committed_at"))
    covered = with_coverage(
        messages.select(*MESSAGE_ORDER), committed, earliest="committed_at"
    )
    wait_micros = micros_between("msg_timestamp", "committed_at")
    return covered.groupBy(
        "msg_partition", F.col("covering_ranges").alias("times_read")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.avg(wait_micros) / 1e6).alias("mean_wait_s"),
        (F.max(wait_micros) / 1e6).alias("max_wait_s"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition at the end of each day."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_lag(dataset.topic().read(), dataset.offset_log())


def consumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by the number of times they were consumed, and report their wait times."""
    dataset = Dataset(spark, data_dir)
    return audit_consumption(dataset.topic().read(), dataset.offset_log())
