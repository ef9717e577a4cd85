"""Helpers for avoiding repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines the projected expression into the filter, so a filter on three
    parsed fields would parse each row four times. The output of ``explode`` is never inlined,
    while filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))
