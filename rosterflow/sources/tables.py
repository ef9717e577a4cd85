"""Table sinks: Cassandra, or Parquet directories with the same guarantees.

Spark may replay a micro-batch after a failure, so every write can carry a label that serves as an
idempotency key: a table commits each label only once.

A Parquet table stores each write in its own subdirectory, a *segment*, which is committed by a
rename once it is complete. Segments are never modified or deleted: an overwrite or compaction adds
a segment that supersedes older ones. A table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.conditions import build_pushdown_filter
from rosterflow.schemas import RECORD_FIELDS
from rosterflow.sources.folders import Folder, write_files

COMPACTION_FAN_IN = 8

_SEGMENT_NAME = re.compile(r"(\d+)-(\d+)-([\w.-]+)")


class Sink(Protocol):
    """A destination for batch writes."""

    def write(self, rows: DataFrame, label: str | None = None) -> None:
        """Write ``rows``. Writes with the same label must be idempotent."""


def new_label() -> str:
    """Generate a unique write label that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


class Segment(NamedTuple):
    """A subdirectory holding the result of the writes for versions ``first`` through ``last``."""

    first: int
    last: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-{self.label}"

    @property
    def writes(self) -> int:
        return self.last - self.first + 1


class ParquetTable:
    """A table with atomic batch writes. With a ``schema``, it can be read before the first write.

    With ``sorted_by`` set, a :meth:`lookup` of a few keys reads only the matching Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sorted_by = sorted_by
        self._folder = Folder(spark, path)

    def write(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically append ``rows``, unless ``label`` is already committed."""
        if version := self._next_number(label):
            self._tidy_up()
            self._commit(
                rows, Segment(version, version, label or new_label()), onto=version - 1
            )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``. Readers see the old data until the write commits."""
        if version := self._next_number(label):
            self._commit(
                rows, Segment(1, version, label or new_label()), onto=version - 1
            )

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current snapshot, or the one preceding the write labelled ``before``.

        Later writes are not visible in the returned DataFrame.
        """
        segments = self._live_segments(before)
        return self._resolve(self._scan(segments), segments)

    def written(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``."""
        return self._scan(
            [segment for segment in self._segments() if segment.label == label]
        )

    def has_earlier_rows(self, label: str) -> bool:
        """Return True if any write was committed before the batch with ``label``."""
        return bool(self._live_segments(before=label))

    def lookup(
        self, keys_df: DataFrame, before: str, where: Column | None = None
    ) -> DataFrame:
        """Return rows matching ``keys_df`` in the snapshot preceding the batch labelled ``before``.

        ``where`` is pushed down to the scan, so a time range filter skips files outside the range.
        """
        segments = self._live_segments(before)
        stored_df = self._scan(segments)
        if where is not None:
            stored_df = stored_df.filter(where)
        if self.sorted_by:
            stored_df = stored_df.filter(build_pushdown_filter(keys_df, self.sorted_by))
        return self._resolve(
            stored_df.join(keys_df, keys_df.columns, "left_semi"), segments
        )

    def version(self) -> int:
        """Return the table version, which is the number of committed writes."""
        return max((segment.last for segment in self._segments()), default=0)

    def labels(self) -> set[str]:
        """Return the labels of all segments."""
        return {segment.label for segment in self._segments()}

    def superseded_paths(self) -> list[str]:
        """Return segment paths that new readers do not need, for a retention policy to remove."""
        superseded = set(self._segments()) - set(self._live_segments())
        return [f"{self.path}/{segment.name}" for segment in sorted(superseded)]

    def _segments(self) -> list[Segment]:
        matches = filter(None, map(_SEGMENT_NAME.fullmatch, self._folder.names()))
        return [Segment(int(match[1]), int(match[2]), match[3]) for match in matches]

    def _next_number(self, label: str | None) -> int | None:
        """Return the next version number, or ``None`` if ``label`` is already committed."""
        segments = self._segments()
        if any(segment.label == label for segment in segments):
            return None
        return max((segment.last for segment in segments), default=0) + 1

    def _live_segments(self, before: str | None = None) -> list[Segment]:
        """Return the segments that have not been superseded, oldest first."""
        segments = self._segments()
        versions = {segment.label: segment.last for segment in segments}
        if before in versions:
            segments = [
                segment for segment in segments if segment.last < versions[before]
            ]
        live: list[Segment] = []
        for segment in sorted(segments, key=lambda s: (s.first, -s.last)):
            if not live or segment.last > live[-1].last:
                live.append(segment)
        return live

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        paths = [f"{self.path}/{segment.name}" for segment in segments]
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self.spark.read.parquet(*paths)

    def _commit(self, rows: DataFrame, segment: Segment, onto: int) -> None:
        """Stage ``rows``, then commit them if the table is still at version ``onto``."""
        if not _SEGMENT_NAME.fullmatch(segment.name):
            raise ValueError(
                f"A label has only letters, digits, '_', '.' and '-': {segment.label}"
            )
        staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        write_files(rows, staging_path, self.sorted_by)
        if self.version() != onto:
            raise RuntimeError(f"Another job wrote to {self.path} at the same time")
        Folder(self.spark, staging_path).rename(segment.name)

    def _resolve(self, rows: DataFrame, segments: Sequence[Segment]) -> DataFrame:
        """Resolve the rows scanned from ``segments`` into the table's logical rows."""
        return rows

    def _tidy_up(self) -> None:
        """Run maintenance before a write. Does nothing by default."""


class Journal(ParquetTable):
    """An auto-compacting table for state that a stream reads in every micro-batch.

    When the latest ``COMPACTION_FAN_IN`` segments cover the same number of writes, they are merged.
    Segment count and write amplification both grow logarithmically with the number of writes.
    """

    def _tidy_up(self) -> None:
        while True:
            candidates = self._live_segments()[-COMPACTION_FAN_IN:]
            if (
                len(candidates) < COMPACTION_FAN_IN
                or candidates[0].writes > candidates[-1].writes
            ):
                return
            compacted_df = self._resolve(self._scan(candidates), candidates)
            label = f"{candidates[-1].label}.c"
            compacted_segment = Segment(candidates[0].first, candidates[-1].last, label)
            self._commit(compacted_df, compacted_segment, onto=compacted_segment.last)


class KeyedTable(Journal):
    """A merge-on-read table with one row per key, where upsert cost depends only on the batch.

    ``merge`` reduces its input to one row per key and preserves the columns. It runs on each batch
    at write time and again across segments on read or compaction, so its result must not depend on
    the order or grouping of the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema, sorted_by)
        self.merge = merge

    def write(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows``, unless ``label`` is already committed."""
        self.write_unique(self.merge(rows), label)

    def write_unique(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert rows that are already unique by key, avoiding a shuffle."""
        super().write(rows, label)

    def _resolve(self, rows: DataFrame, segments: Sequence[Segment]) -> DataFrame:
        return self.merge(rows) if len(segments) > 1 else rows


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored data."""
    table = ParquetTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


@dataclass(frozen=True)
class CassandraTable:
    """An existing Cassandra table, written through the Spark Cassandra connector.

    The host and credentials come from the session's ``spark.cassandra.*`` settings or ``options``.
    Cassandra upserts by primary key, so a replayed batch needs no label. The ``write_time`` column
    sets each row's write timestamp, which prevents a late message from overwriting a newer one.

    ``merge`` optionally reduces each batch to one row per key first, so that a hot key does not
    overload the node that owns it. Message position breaks timestamp ties only within a batch:
    across batches, Cassandra resolves ties per cell, so a row can mix values from both messages.
    """

    keyspace: str
    table: str
    columns: Sequence[str] = RECORD_FIELDS
    write_time: str | None = "msg_timestamp"
    merge: Callable[[DataFrame], DataFrame] | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows`` by the table's primary key."""
        if self.merge:
            rows = self.merge(rows)
        columns = [F.col(name) for name in self.columns]
        options = {**self.options, "keyspace": self.keyspace, "table": self.table}
        if self.write_time:
            columns.append(F.unix_micros(self.write_time).alias("write_micros"))
            options["writetime"] = "write_micros"
        writer = rows.select(*columns).write.format("org.apache.spark.sql.cassandra")
        writer.options(**options).mode("append").save()
