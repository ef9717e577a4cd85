"""Deduplicate writes to one row per key.

These use aggregates rather than window functions. Partial aggregation runs before the shuffle, so a
hot key with a third of all writes costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting lowest.

    ``aggregates`` are computed over all rows of the key and replace the columns of the same name.
    """
    value_cols = [
        name for name in rows.columns if name not in {*key, *order, *aggregates}
    ]
    latest = F.max(F.struct(*order, *value_cols)).alias("latest")
    agg_exprs = [expression.alias(name) for name, expression in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(latest, *agg_exprs)
        .select("*", "latest.*")
        .select(*rows.columns)
    )


def last_known_values(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each field per key, according to ``order``."""
    with_write_order = rows.withColumn("write_order", F.struct(*order))
    last_values = (
        F.expr(f"max_by({field}, IF({field} IS NULL, NULL, write_order)) AS {field}")
        for field in fields
    )
    return with_write_order.groupBy(*key).agg(*last_values)
