"""Classify emails as new or returning, and track the serving table's daily growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.times import utc_day
from rosterflow.operators.messages import decode_keyed
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import KeyedTable, ParquetTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun
from rosterflow.workspace import job_folder

COUNT_COLUMNS = ("active_emails", "known_emails", "new_emails")
ACTIVITY_SCHEMA = "email string, utc_day date"
DAILY_SCHEMA = (
    "utc_day date, active_emails bigint, known_emails bigint, new_emails bigint, "
    "returning_emails bigint, table_size bigint"
)


class GrowthReport:
    """Daily counts of known (in the ``served`` snapshot), new and returning emails.

    Each email's active days are stored. A batch computes count deltas for its own emails and adds
    them to the stored daily totals; late data can move an email's first-seen date earlier. The
    first batch also stores the snapshot's emails as activity rows with a null day, so later batches
    look up only their own emails and never read the snapshot.
    """

    def __init__(self, served: DataFrame, folder: str):
        spark = served.sparkSession
        self._served = served.select("email")
        self._served_rows = ParquetTable(spark, f"{folder}/served_rows", "count bigint")
        self._served_rows.write(served.groupBy().count(), label="snapshot")
        self._visits = KeyedTable(
            spark,
            f"{folder}/visits",
            ACTIVITY_SCHEMA,
            lambda df: df.distinct(),
            "email",
        )
        self._daily = ParquetTable(spark, f"{folder}/daily", DAILY_SCHEMA)

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start the streaming query that updates the report from ``topic``."""
        messages = decode_keyed(topic.stream(), ["email"])
        activity = messages.select("email", utc_day("msg_timestamp").alias("utc_day"))
        return run.start(activity, self.write)

    def read(self) -> DataFrame:
        """Return one row for each day that has messages."""
        return self._daily.read()

    def write(self, activity: DataFrame, label: str) -> None:
        """Update the daily counts from one micro-batch of (``email``, ``utc_day``) rows."""
        if not self._visits.has_earlier_rows(label):
            activity = activity.unionByName(self._served, allowMissingColumns=True)
        self._visits.write(activity, label)
        totals = (
            self._changes(label)
            .unionByName(self.read().select("utc_day", *COUNT_COLUMNS))
            .groupBy("utc_day")
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        # An unpartitioned window is safe here because there is only one row per day.
        cumulative_new_emails = F.sum("new_emails").over(Window.orderBy("utc_day"))
        derived_columns = {
            "returning_emails": F.expr("active_emails - known_emails - new_emails"),
            "table_size": cumulative_new_emails + self._served_rows.read().scalar(),
        }
        self._daily.replace(totals.withColumns(derived_columns), label)

    def _changes(self, label: str) -> DataFrame:
        """Return one batch's deltas to the daily counts; deltas can be negative."""
        activity = self._visits.written(label).withColumn("is_new", F.lit(True))
        if self._visits.has_earlier_rows(label):
            activity = (
                self._visits.lookup(activity.select("email"), before=label)
                .withColumn("is_new", F.lit(False))
                .unionByName(activity)
                .groupBy("email", "utc_day")
                .agg(F.bool_and("is_new").alias("is_new"))
            )

        # An email has at most one row per day, so window partitions stay small even for hot keys.
        email_window = Window.partitionBy("email")
        day, is_new = F.col("utc_day"), F.col("is_new")
        is_known = F.bool_or(day.isNull()).over(email_window)
        is_first_day = day == F.min(day).over(email_window)
        was_first_day = day.eqNullSafe(F.min(F.when(~is_new, day)).over(email_window))
        deltas = activity.select(
            day,
            is_new.cast("int").alias("active_emails"),
            (is_new & is_known).cast("int").alias("known_emails"),
            F.when(is_known, 0)
            .otherwise(is_first_day.cast("int") - was_first_day.cast("int"))
            .alias("new_emails"),
        )
        return deltas.filter(day.isNotNull())


def stream_new_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known, new and returning emails per day, with the serving table's end-of-day size."""
    folder = job_folder(spark, "stream_new_profiles")
    dataset = Dataset(spark, data_dir)
    report = GrowthReport(dataset.served(), folder)
    report.start(dataset.topic(), StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return report.read()
