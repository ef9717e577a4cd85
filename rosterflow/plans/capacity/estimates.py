"""Approximate queries whose memory usage does not grow with the number of messages."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import is_non_empty
from rosterflow.functions.times import utc_day
from rosterflow.operators.bloom import build_bloom_filter, with_membership
from rosterflow.operators.frequent import approx_frequent_items
from rosterflow.operators.messages import decode_keyed
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder, stage

# 2^14 registers take 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
SIZE_PERCENTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}
HOT_KEY_MIN_SHARE = 0.002


def daily_email_sketches(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each day's exact email occurrence count (``sightings``) and HyperLogLog ``sketch``."""
    archived = archive.filter(is_non_empty("email")).select(
        "record_id", "sent_at", F.xxhash64("email")
    )
    retained = decode_keyed(messages, ["email"]).select(
        "msg_timestamp", F.xxhash64("email")
    )
    occurrences = (
        archived.distinct()
        .drop("record_id")
        .union(retained)
        .toDF("seen_at", "email_hash")
    )
    return occurrences.groupBy(utc_day("seen_at").alias("utc_day")).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg("email_hash", SKETCH_BITS).alias("sketch"),
    )


def approx_distinct_by_window(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct email counts.

    The windows run only over the daily sketches, which take one small row per day.
    """
    by_day = Window.orderBy(F.unix_date("utc_day"))
    windows = {
        "week_emails": by_day.rangeBetween(-6, 0),
        "total_emails": by_day.rangeBetween(Window.unboundedPreceding, 0),
    }
    return sketches.select(
        "utc_day",
        "sightings",
        F.hll_sketch_estimate("sketch").alias("day_emails"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def payload_sizes(messages: DataFrame) -> DataFrame:
    """Return the payload count, maximum size and approximate size percentiles per topic and day."""
    size = F.octet_length("msg_value").cast("bigint")
    percentiles = F.percentile_approx(
        size, list(SIZE_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        messages.filter(F.isnotnull("msg_value"))
        .groupBy("topic", utc_day("msg_timestamp").alias("utc_day"))
        .agg(
            F.count("*").alias("messages"),
            F.max(size).alias("max_bytes"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(SIZE_PERCENTILES)
            ),
        )
    )


def hot_emails(messages: DataFrame, min_share: float = HOT_KEY_MIN_SHARE) -> DataFrame:
    """Return every email with at least ``min_share`` of the messages, and none below 3/4 of that.

    Estimates undercount by at most ``min_share / 4`` of the total message count.
    """
    emails = decode_keyed(messages, ["email"])
    counts = stage(
        approx_frequent_items(emails, "email", counters=math.ceil(4 / min_share))
    )
    total = counts.agg(F.max("occurrences")).first()[0] or 0
    is_hot = F.col("occurrences") >= total * min_share * 0.75
    return counts.filter(F.isnotnull("value") & is_hot).select(
        F.col("value").alias("email"),
        F.col("occurrences").alias("estimated_messages"),
        F.lit(total).cast("bigint").alias("total_messages"),
    )


def approx_distinct_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches and estimate daily, rolling 7-day and cumulative distinct emails."""
    dataset = Dataset(spark, data_dir)
    sketches = daily_email_sketches(dataset.archive(), dataset.topic().read())
    return approx_distinct_by_window(
        save_table(sketches, job_folder(spark, "approx_distinct_emails"))
    )


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of message size per topic and day, to set batch and message limits."""
    return payload_sizes(Dataset(spark, data_dir).topic(name=None).read())


def approx_hot_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails that receive the most writes, such as placeholder addresses."""
    return hot_emails(Dataset(spark, data_dir).topic().read())


def approx_known_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message against a stored Bloom filter of the emails in the serving table.

    If ``maybe_known`` is false, the message is guaranteed to be an insert and needs no lookup.
    """
    dataset = Dataset(spark, data_dir)
    path = job_folder(spark, "approx_known_emails")
    bloom_filter = save_table(build_bloom_filter(dataset.served(), "email"), path)
    emails = decode_keyed(dataset.topic().read(), ["email"]).select(
        *POSITION_COLUMNS, "email"
    )
    return with_membership(emails, "email", bloom_filter, answer="maybe_known")
