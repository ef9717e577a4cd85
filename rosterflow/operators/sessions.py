"""Sessionization: group each key's events into sessions based on an inactivity gap.

Sessions are mergeable, so a stream can incorporate late events without retaining the raw events.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.times import floor_time, micros, micros_between


def aggregate_partial_sessions(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into partial sessions with ``first_at``, ``last_at`` and summed ``metrics``.

    Events in the same tumbling window of length ``gap`` always share a session. Pre-aggregating by
    window reduces even a hot key to one row per window, regardless of its event count.
    """
    partial_sessions = events.groupBy(
        *key, floor_time(time_col, gap).alias("period")
    ).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *(F.sum(value).alias(name) for name, value in metrics.items()),
    )
    return partial_sessions.drop("period")


def merge_sessions(
    sessions: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap`` apart, summing their other columns."""
    metric_cols = [
        name for name in sessions.columns if name not in {*key, "first_at", "last_at"}
    ]
    window = Window.partitionBy(*key).orderBy("first_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", micros_between(max_prev_end, "first_at") > micros(gap)
        )
        .withColumn("session_no", F.count_if("after_pause").over(window))
        .groupBy(*key, "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .drop("session_no")
    )
