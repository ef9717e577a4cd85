"""Ordered window functions that stay parallel under data skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task, so a hot key such as a placeholder
email or a busy topic partition overloads that task. This module range-partitions each hot key into
slices of roughly equal size. The window is evaluated per slice, and a summary with one row per
slice propagates values across slice boundaries. The result is exact for any choice of boundaries;
sampling only affects how balanced the slices are.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterflow.functions.conditions import MAX_ALTERNATIVES
from rosterflow.functions.records import all_of
from rosterflow.operators.columns import with_column_once
from rosterflow.settings import SLICE_ROWS_SETTING

DEFAULT_SLICE_ROWS = 25_000
MIN_SLICES = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


class Frame(Enum):
    """The window frame relative to the current row: preceding, following or all rows of its key."""

    BEFORE = "before"
    AFTER = "after"
    ALL = "all"

    def window(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. ``AFTER`` sorts descending so that the frame only expands."""
        direction = F.desc if self is Frame.AFTER else F.asc
        end = Window.unboundedFollowing if self is Frame.ALL else -1
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over a window frame that can be merged across slices.

    ``combine`` merges the result from a row's own slice with the result from the other slices. If
    ``aggregate`` is ``None``, the nearest non-null value is used.
    """

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column] | None
    combine: Callable[[Column, Column], Column]

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Apply the aggregate over each row's window frame."""
        agg_expr = (
            self.aggregate(value) if self.aggregate else F.last(value, ignorenulls=True)
        )
        return agg_expr.over(self.frame.window(partition_cols, order))

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a whole slice contributes to other slices."""
        if self.aggregate:
            return self.aggregate(self.value)
        select_nearest = F.max_by if self.frame is Frame.BEFORE else F.min_by
        return select_nearest(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )


def last_before(value: Column) -> WindowAggregate:
    """Return the last non-null value in the preceding rows."""
    return WindowAggregate(value, Frame.BEFORE, None, F.coalesce)


def first_after(value: Column) -> WindowAggregate:
    """Return the first non-null value in the following rows."""
    return WindowAggregate(value, Frame.AFTER, None, F.coalesce)


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum over the preceding rows."""
    return WindowAggregate(value, Frame.BEFORE, F.max, F.greatest)


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum over the preceding rows, or 0 for the first row."""
    return WindowAggregate(
        value,
        Frame.BEFORE,
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def aggregate_over_key(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowAggregate:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key."""
    return WindowAggregate(
        value, Frame.ALL, aggregate, lambda local, overall: F.coalesce(overall, local)
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by a non-null ``key``, with numeric or timestamp ``order`` columns.

    Create one with :meth:`fit` or :meth:`in_blocks`. ``add_slice_no`` numbers the slices in sort
    order. ``is_cut`` is true for every key with multiple slices, and possibly for others.
    """

    key: Sequence[str]
    order: Sequence[str]
    add_slice_no: Callable[[DataFrame], DataFrame] | None = None
    is_cut: Column | None = None

    @classmethod
    def in_blocks(
        cls, key: Sequence[str], order: Sequence[str], block: Column
    ) -> "SlicedWindow":
        """Slice by a ``block`` number that is non-decreasing in ``order``, e.g. an offset block."""
        return cls(
            key, order, lambda rows: rows.withColumn("slice_no", block), F.lit(True)
        )

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        key_counts: DataFrame | None = None,
    ) -> "SlicedWindow":
        """Detect hot keys and choose their slice boundaries from a sample of bounded size.

        This counts and samples ``rows``, so they should be cheap to read. They need not be the
        rows scanned later, but should have a similar distribution over ``key`` and ``order``.

        If counts are already available, pass ``key_counts`` with each ``key`` and its
        ``row_count``. When there are few hot keys, the sample and the second read in :meth:`scan`
        then filter on their values, which enables page skipping in files sorted by the key.
        """
        rows_per_slice = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        may_be_hot, row_count = _large_key_filter(rows, key, key_counts, rows_per_slice)
        # Other keys get a null sort key, so a hash collision with a hot key cannot split them.
        sort_key = F.when(may_be_hot, _sort_key(rows, key, order))
        boundaries = _sample_slice_boundaries(
            rows.filter(may_be_hot).select(sort_key.alias("place")),
            row_count,
            rows_per_slice,
        )
        if not boundaries:
            return cls(key, order)
        is_sliced = may_be_hot & F.xxhash64(*key).isin(
            *{boundary["key_hash"] for boundary in boundaries}
        )
        return cls(
            key,
            order,
            partial(_with_slice_number, place=sort_key, cuts=boundaries),
            is_sliced,
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key and slice so that multiple scans can share one shuffle."""
        if self.add_slice_no is None:
            return rows
        # Repartition explicitly, or Spark would reuse an existing partitioning on the key alone.
        return self.add_slice_no(rows).repartition(*self.key, "slice_no")

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate. If there are hot keys, ``rows`` are read twice."""
        if self.add_slice_no is None:
            return rows.withColumns(
                {
                    name: agg.combine(
                        agg.over(agg.value, self.key, self.order), F.lit(None)
                    )
                    for name, agg in aggregates.items()
                }
            )

        slice_key = [*self.key, "slice_no"]
        sliced = rows
        hot_key_rows = rows.filter(self.is_cut)
        if "slice_no" not in rows.columns:
            sliced = self.spread(rows)
            hot_key_rows = self.add_slice_no(hot_key_rows)
        local_results = sliced.withColumns(
            {
                name: agg.over(agg.value, slice_key, self.order)
                for name, agg in aggregates.items()
            }
        )
        summaries = hot_key_rows.groupBy(*slice_key).agg(
            *(agg.of_slice(self.order).alias(name) for name, agg in aggregates.items())
        )
        carry_cols = (
            agg.over(F.col(name), self.key, ["slice_no"]).alias(f"carried_{name}")
            for name, agg in aggregates.items()
        )
        combined_cols = (
            agg.combine(F.col(name), F.col(f"carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        )
        carry_df = summaries.select(*slice_key, *carry_cols)
        return local_results.join(carry_df, slice_key, "left").select(
            *rows.columns, *combined_cols
        )


def _sort_key(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Column:
    """Build a fixed-width struct that sorts by key hash and then by ``order``."""
    types = dict(rows.dtypes)
    numeric_order_cols = (
        F.unix_micros(name).alias(name) if types[name] == "timestamp" else name
        for name in order
    )
    return F.struct(F.xxhash64(*key).alias("key_hash"), *numeric_order_cols)


def _large_key_filter(
    rows: DataFrame,
    key: Sequence[str],
    key_counts: DataFrame | None,
    rows_per_slice: int,
) -> tuple[Column, int]:
    """Return a predicate for keys that may need slicing and its approximate matching row count."""
    if key_counts is not None:
        large_keys = key_counts.filter(F.col("row_count") > rows_per_slice).select(
            *key, "row_count"
        )
        hot_keys = large_keys.orderBy(F.desc("row_count")).take(MAX_ALTERNATIVES + 1)
        if len(hot_keys) <= MAX_ALTERNATIVES:
            is_hot = all_of(
                F.col(name).isin([row[name] for row in hot_keys]) for name in key
            )
            return is_hot, sum(row["row_count"] for row in hot_keys)
    row_count = rows.count()
    return (
        (F.lit(True), row_count)
        if row_count > rows_per_slice * MIN_SLICES
        else (F.lit(False), 0)
    )


def _sample_slice_boundaries(
    sort_keys: DataFrame, row_count: int, rows_per_slice: int
) -> list[dict]:
    """Sample sorted slice boundaries for ``row_count`` rows. Keys that fit in one slice get none.

    The sample is capped at about ``MAX_SLICES * SAMPLES_PER_SLICE`` rows regardless of input size.
    """
    if not row_count:
        return []
    rows_per_slice = max(rows_per_slice, row_count // MAX_SLICES)
    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = sort_keys.sample(step / rows_per_slice, seed=0).agg(
        F.sort_array(F.collect_list("place"))
    )
    by_key = groupby(sample.first()[0], key=itemgetter("key_hash"))
    return [
        boundary.asDict() for _, group in by_key for boundary in list(group)[step::step]
    ]


def _with_slice_number(
    rows: DataFrame, place: Column, cuts: Sequence[dict]
) -> DataFrame:
    """Add ``slice_no``, the number of boundaries in ``cuts`` at or before the sort key ``place``.

    The binary search is unrolled into one projection per step so that Spark can compile it. Each
    step embeds only the boundaries it may need to compare against.
    """
    search_df = rows.withColumns({"place": place, "branch": F.lit(0)})
    pivots_type = ArrayType(search_df.schema["place"].dataType)
    for bit in reversed(range(len(cuts).bit_length())):
        pivots = F.from_json(
            F.lit(json.dumps(cuts[(1 << bit) - 1 :: 2 << bit])), pivots_type
        )
        is_right_branch = F.get(pivots, "branch") <= F.col("place")
        branch = 2 * F.col("branch") + F.when(is_right_branch, 1).otherwise(0)
        search_df = search_df.withColumn("branch", branch)
    return with_column_once(search_df, "slice_no", F.col("branch")).drop(
        "place", "branch"
    )
