"""Library config keys and a context manager for temporarily overriding Spark settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Output directory for built-in jobs. If unset, output is only kept until the application exits.
OUTPUT_SETTING = "spark.rosterflow.outputDir"
# Minimum number of rows per slice of a skewed key.
SLICE_ROWS_SETTING = "spark.rosterflow.sliceRows"
# Number of comparisons per string above which the edit-distance join splits a block further.
COMPARISONS_SETTING = "spark.rosterflow.comparisonsPerText"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
