"""Exact percentiles per group, without loading an entire group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.sliced_window import (
    SlicedWindow,
    aggregate_over_key,
    sum_before,
)


def exact_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per ``key`` with its count of ``values`` and each named percentile.

    Uses the nearest-rank method: percentile p of n values is the one at rank ceil(p * n / 100) in
    ascending order. Nulls are ignored. Equal values are counted before the shuffle, and ranks come
    from cumulative counts. ``df`` is read more than once, so it should be cheap to read.
    """
    values = df.select(*key, value_col).filter(F.isnotnull(value_col))
    weight = F.col("count")
    ranked = SlicedWindow.fit(values, key, [value_col]).scan(
        values.groupBy(*key, value_col).count(),
        below=sum_before(weight),
        total=aggregate_over_key(F.sum, weight),
    )
    percentile_exprs = (
        F.expr(
            f"min(IF((below + count) * 100 >= total * {percent}, {value_col}, NULL)) AS {name}"
        )
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(*key).agg(F.max("total").alias("values"), *percentile_exprs)
