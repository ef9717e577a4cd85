"""Partition landed responses by day, so that a daily run reads only its own partition."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.times import utc_day, utc_hour
from rosterflow.schemas import RESPONSE_SCHEMA
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.folders import Folder, write_files
from rosterflow.streaming.batches import StreamRun, time_range_filter
from rosterflow.workspace import cached, job_folder

DATED_SCHEMA = f"{RESPONSE_SCHEMA}, utc_day date"


@dataclass(frozen=True)
class DailyLanding:
    """Stores each request once, in ``<path>/utc_day=<day of fetched_at>``. Single writer only."""

    spark: SparkSession
    path: str

    def start(self, responses: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start writing a stream of responses to daily partitions."""
        return run.start(responses, self.write)

    def write(self, responses: DataFrame, label: str | None = None) -> None:
        """Append requests missing from their daily partitions; no others are listed or modified.

        The write is idempotent without a label: a replayed batch adds only the missing rows, even
        after a partial write.
        """
        hour = utc_hour("fetched_at").alias("fetched_at")
        with cached(responses.select(hour).distinct()) as hours:
            days = [
                day
                for (day,) in hours.select(utc_day("fetched_at")).distinct().collect()
            ]
            existing = self._read_folders(days).filter(
                time_range_filter(hours, "fetched_at")
            )
        with_day = responses.withColumn("utc_day", utc_day("fetched_at"))
        new_rows = with_day.dropDuplicates(["request_id"]).join(
            existing, "request_id", "left_anti"
        )
        sorted_rows = new_rows.sortWithinPartitions("utc_day", "fetched_at")
        write_files(sorted_rows, self.path, partitioned_by=["utc_day"])

    def read(self) -> DataFrame:
        """Return all responses, including the ``utc_day`` partition column."""
        return self._read_paths([self.path])

    def read_days(self, first_day: date, last_day: date | None = None) -> DataFrame:
        """Return the responses for one day or an inclusive date range."""
        span_days = ((last_day or first_day) - first_day).days
        return self._read_folders(
            [first_day + timedelta(days) for days in range(span_days + 1)]
        )

    def _read_folders(self, days: list[date]) -> DataFrame:
        return self._read_paths([f"{self.path}/utc_day={day}" for day in days])

    def _read_paths(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if Folder(self.spark, path).exists()]
        options = {"basePath": self.path} if existing_paths else {}
        return (
            self.spark.read.schema(DATED_SCHEMA)
            .options(**options)
            .parquet(*existing_paths)
        )


def partition_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses into daily partitions; return their metadata and body hashes."""
    folder = job_folder(spark, "partition_landing")
    landing = DailyLanding(spark, f"{folder}/days")
    run = StreamRun(f"{folder}/checkpoint")
    landing.start(Dataset(spark, data_dir).response_stream(), run).awaitTermination()
    metadata_cols = (
        "utc_day",
        "request_id",
        "run_id",
        "fetched_at",
        "http_status",
        "elapsed_ms",
    )
    return landing.read().select(
        *metadata_cols, F.sha2("body", 256).alias("body_sha256")
    )
