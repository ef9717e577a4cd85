"""Run a stream as labelled micro-batches, and deduplicate against earlier batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.functions.conditions import MAX_ALTERNATIVES, any_of
from rosterflow.functions.times import HOUR, micros, utc_hour
from rosterflow.sources.tables import ParquetTable

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger settings of a streaming query.

    By default the query stops after processing all available data. With ``follow`` it runs until
    stopped, triggering at most one micro-batch per ``interval``.
    """

    checkpoint: str
    follow: bool = False
    interval: str = "2 minutes"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` configured with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval} if self.follow else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its label.

        A batch replayed after a failure keeps the same label. Batch IDs restart with a new
        checkpoint, so the label also includes the query ID that Spark stores in the checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "Spark did not name the stream; PYSPARK_PIN_THREAD must be on"
                )
            handler(batch_df, f"{query_id}.{batch_id}")

        return (
            self.writer(stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


def require_same_stream(table: ParquetTable, label: str) -> None:
    """Raise if an aggregate table was written under another checkpoint, to avoid double counts."""
    query_id = label.split(".")[0]
    if any(stored_label.split(".")[0] != query_id for stored_label in table.labels()):
        raise RuntimeError(
            f"{table.path} belongs to another checkpoint; write to a new table"
        )


def time_range_filter(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter on ``time_col`` that covers the hours present in ``df``, plus ``margin``.

    A late or clock-skewed row adds only its own hour, rather than every hour in between.
    """
    hours_df = df.select(F.unix_micros(utc_hour(time_col))).distinct()
    hour_starts = sorted(
        hour for (hour,) in hours_df.limit(MAX_ALTERNATIVES + 1).collect()
    )
    if len(hour_starts) > MAX_ALTERNATIVES:
        return F.lit(True)
    intervals: list[list[int]] = []
    for hour_start in hour_starts:
        lower = hour_start - micros(margin)
        upper = hour_start + micros(HOUR + margin)
        if intervals and lower <= intervals[-1][1]:
            lower = intervals.pop()[0]
        intervals.append([lower, upper])
    bounds = (
        [F.timestamp_micros(F.lit(bound)) for bound in interval]
        for interval in intervals
    )
    return any_of([F.col(time_col).between(*pair) for pair in bounds])


def drop_seen_rows(
    df: DataFrame, table: ParquetTable, key: Sequence[str], time_col: str, label: str
) -> DataFrame:
    """Drop rows whose key was already written to ``table`` by a batch before ``label``.

    Rows with the same key must have the same ``time_col`` value. This limits the scan of ``table``
    to the hours in the batch, regardless of how long the stream has run.
    """
    if not table.has_earlier_rows(label):
        return df
    seen_df = table.lookup(
        df.select(*key), before=label, where=time_range_filter(df, time_col)
    )
    return df.join(seen_df, list(key), "left_anti")
