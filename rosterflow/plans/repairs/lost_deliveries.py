"""Republish profiles that were fetched but never delivered to the topic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import timestamp_literal, shift_time
from rosterflow.operators.messages import decode_lossless
from rosterflow.operators.responses import SINGLE_SPACING, Spacing
from rosterflow.plans.monitoring.deliveries import DELIVERY_WINDOW, count_deliveries
from rosterflow.plans.producer.publish import accepted_messages, screen_responses
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import Journal, ParquetTable
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.workspace import job_folder, stage

EPOCH = datetime.fromtimestamp(0, UTC)
# To tolerate clock skew, the topic is complete up to a time only once this many messages reach it.
COMPLETENESS_SAMPLE_SIZE = 10


def resent_requests_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the ledger table that tracks which requests have had their profiles resent."""
    return Journal(spark, path, "request_id bigint")


def resend_lost(
    responses: DataFrame,
    messages: DataFrame,
    target: Topic,
    ledger: ParquetTable,
    retained_from: datetime,
    as_of: datetime,
    window: timedelta = DELIVERY_WINDOW,
    spacing: Spacing = SINGLE_SPACING,
) -> None:
    """Publish each valid response with no delivery in ``messages`` to ``target`` once.

    ``messages`` must be complete from ``retained_from`` to ``as_of``. Only responses whose entire
    delivery ``window`` falls in that range are checked, since earlier messages may have expired and
    later ones may be in flight. A failure between publishing and updating ``ledger`` causes
    duplicate sends on retry.
    """
    is_eligible = (F.col("fetched_at") >= timestamp_literal(retained_from)) & (
        shift_time("fetched_at", window) <= timestamp_literal(as_of)
    )
    eligible = responses.filter(is_eligible)
    messages_in_range = messages.filter(
        F.col("msg_timestamp").between(
            timestamp_literal(retained_from), timestamp_literal(as_of)
        )
    )
    lost = count_deliveries(eligible, messages_in_range, window).filter(
        F.col("deliveries") == 0
    )
    to_send = stage(
        lost.select("request_id").join(ledger.read(), "request_id", "left_anti")
    )
    screened = screen_responses(
        eligible.join(to_send, "request_id", "left_semi"), spacing
    )
    target.write(accepted_messages(screened))
    ledger.write(to_send)


def estimate_complete_time_range(messages: DataFrame) -> tuple[datetime, datetime]:
    """Conservatively estimate the time range in which ``messages`` has every published message.

    The range starts at the latest first-message timestamp among partitions that no longer start at
    offset 0, or at the earliest one overall if nothing has expired. It ends at the timestamp of the
    tenth most recent message.
    """
    timestamp_us = F.unix_micros("msg_timestamp").alias("stamp")
    first_message = F.min(F.struct("msg_offset", timestamp_us)).alias("first")
    first_messages = messages.groupBy("msg_partition").agg(first_message)
    retention_start = F.max(F.when(F.col("first.msg_offset") > 0, F.col("first.stamp")))
    start = first_messages.agg(
        F.coalesce(retention_start, F.min("first.stamp"))
    ).first()[0]
    latest = (
        messages.select(timestamp_us)
        .orderBy(F.desc("stamp"))
        .limit(COMPLETENESS_SAMPLE_SIZE)
    )
    end = latest.agg(F.min("stamp")).first()[0]
    return EPOCH + timedelta(microseconds=start or 0), EPOCH + timedelta(
        microseconds=end or 0
    )


def resend_lost_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    retained_from: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish fetched but undelivered profiles to a new topic and return its messages.

    Omitted time bounds default to those from :func:`estimate_complete_time_range`.
    """
    dataset = Dataset(spark, data_dir)
    messages = dataset.topic().read()
    start, end = estimate_complete_time_range(messages)
    target = FolderTopic(spark, job_folder(spark, "resend_lost_profiles", per_run=True))
    ledger = resent_requests_table(spark, job_folder(spark, "resent_requests"))
    resend_lost(
        dataset.responses(),
        messages,
        target,
        ledger,
        retained_from or start,
        as_of or end,
    )
    return decode_lossless(target.read())
