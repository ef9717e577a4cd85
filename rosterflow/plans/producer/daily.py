"""Scheduled producer job that publishes each full UTC day once.

Any scheduler can call :func:`publish_days`. A ledger of completed days makes it idempotent.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import timestamp_literal, utc_day
from rosterflow.operators.responses import SINGLE_SPACING, Spacing
from rosterflow.plans.producer.publish import accepted_messages, screen_responses
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import Journal, ParquetTable
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.workspace import cached, job_folder, stage

LEDGER_SCHEMA = (
    "utc_day date, runs bigint, responses bigint, published bigint, rejected bigint"
)


def ledger_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the ledger table of completed days."""
    return Journal(spark, path, LEDGER_SCHEMA)


def publish_days(
    responses: DataFrame,
    topic: Topic,
    ledger: ParquetTable,
    first_day: date,
    last_day: date | None = None,
    spacing: Spacing = SINGLE_SPACING,
) -> None:
    """Publish the valid responses for one day or an inclusive date range.

    Days in the ledger are skipped, and days outside the range are not backfilled. If an earlier
    call failed between publishing and updating the ledger, only the missing messages are sent.
    """

    end = (last_day or first_day) + timedelta(days=1)
    entries = ledger.read().filter(
        (F.col("utc_day") >= first_day) & (F.col("utc_day") < end)
    )
    completed_days = [row["utc_day"] for row in entries.select("utc_day").collect()]
    if len(completed_days) >= (end - first_day).days:
        return

    def filter_pending_days(df: DataFrame, time_col: str) -> DataFrame:
        in_range = (F.col(time_col) >= timestamp_literal(first_day)) & (
            F.col(time_col) < timestamp_literal(end)
        )
        return df.filter(in_range & ~utc_day(time_col).isin(completed_days))

    with cached(
        screen_responses(filter_pending_days(responses, "fetched_at"), spacing)
    ) as screened:
        messages = accepted_messages(screened)
        published = filter_pending_days(
            topic.read_since(first_day), "msg_timestamp"
        ).select(*messages.columns)
        if not published.isEmpty():
            messages = stage(messages).exceptAll(published)
        topic.write(messages)
        ledger.write(_build_ledger_entries(screened))


def _build_ledger_entries(screened: DataFrame) -> DataFrame:
    return screened.groupBy(utc_day("fetched_at").alias("utc_day")).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("responses"),
        F.count("msg_value").alias("published"),
        F.count("faults").alias("rejected"),
    )


def reconcile_ledger(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ledger with ``published`` recomputed from the messages in the topic."""
    daily_counts = messages.groupBy(utc_day("msg_timestamp").alias("utc_day")).count()
    reconciled = ledger.join(daily_counts, "utc_day", "left").withColumn(
        "published", F.zeroifnull("count")
    )
    return reconciled.select(*ledger.columns)


def publish_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days but the last, then run and rerun the last day; return the ledger."""
    folder = job_folder(spark, "publish_daily")
    topic = FolderTopic(spark, f"{folder}/topic")
    ledger = ledger_table(spark, f"{folder}/ledger")
    responses = Dataset(spark, data_dir).responses()
    first_day, last_day = responses.agg(
        utc_day(F.min("fetched_at")), utc_day(F.max("fetched_at"))
    ).first()
    if last_day is not None:
        publish_days(responses, topic, ledger, first_day, last_day - timedelta(days=1))
        publish_days(responses, topic, ledger, last_day)
        publish_days(responses, topic, ledger, last_day)
    return reconcile_ledger(ledger.read(), topic.read())
