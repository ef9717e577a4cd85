"""Readers for the five tables of a profile feed, stored under a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow import schemas
from rosterflow.sources.folders import Folder, stream_files
from rosterflow.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Reads tables from ``<folder>/<table>.parquet`` (a file or folder) with explicit schemas."""

    spark: SparkSession
    folder: str

    def responses(self) -> DataFrame:
        """Read the raw HTTP responses, which may contain duplicate rows."""
        return self._read("api_responses", schemas.RESPONSE_SCHEMA)

    def response_stream(self) -> DataFrame:
        """Read the raw HTTP responses as a file stream."""
        return stream_files(
            self.spark, self._path("api_responses"), schemas.RESPONSE_SCHEMA
        )

    def topic(self, name: str | None = schemas.PROFILE_TOPIC) -> FolderTopic:
        """Return a topic from the broker log: the profile topic by default, or all for ``None``."""
        return FolderTopic(self.spark, self._path("topic_messages"), name)

    def offset_log(self) -> DataFrame:
        """Read the consumer's planned and committed offset ranges, per batch and partition."""
        return self._read("consumer_offsets", schemas.OFFSET_LOG_SCHEMA)

    def archive(self) -> DataFrame:
        """Read typed records of messages the broker no longer retains. May contain duplicates."""
        return self._read("profile_archive", schemas.ARCHIVE_SCHEMA)

    def served(self) -> DataFrame:
        """Read the serving table, which has one row per email."""
        return self._read("served_profiles", schemas.SERVED_SCHEMA)

    def _path(self, table: str) -> str:
        path = f"{self.folder}/{table}.parquet"
        if not Folder(self.spark, path).exists():
            raise FileNotFoundError(f"The dataset has no table at {path}")
        return path

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
