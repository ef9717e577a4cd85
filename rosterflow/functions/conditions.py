"""Predicates over many literal values that can be pushed down to a Parquet scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many OR terms, query planning costs more than page skipping saves.
MAX_ALTERNATIVES = 1024


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since a long chain overflows the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching the values of ``column`` in ``df``, or all rows if too many exist.

    Uses OR because Parquet checks a long ``IN`` list against a page only by its min and max.
    """
    values = df.select(column).distinct().limit(MAX_ALTERNATIVES + 1).collect()
    if len(values) > MAX_ALTERNATIVES:
        return F.lit(True)
    return any_of([F.col(column) == value for (value,) in values])
