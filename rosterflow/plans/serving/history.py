"""Build the profile version history (SCD Type 2) that an upserted table does not retain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import is_non_empty
from rosterflow.operators.sliced_window import (
    SlicedWindow,
    first_after,
    last_before,
    aggregate_over_key,
    sum_before,
)
from rosterflow.schemas import VALUE_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder


def build_version_history(archive: DataFrame) -> DataFrame:
    """Return one row per interval during which an email's profile was unchanged.

    The second pass only processes the first record of each version. The ``records`` count is the
    difference in row number to the next version's first record, which avoids a group-by.
    """
    records = archive.filter(is_non_empty("email"))
    window = SlicedWindow.fit(records, ["email"], ["sent_at", "record_id"])
    profile, one = F.struct(*VALUE_FIELDS), F.lit(1)
    with_previous = window.scan(
        window.spread(records.dropDuplicates(["record_id", "email"])),
        previous=last_before(profile),
        record_no=sum_before(one),
        all_records=aggregate_over_key(F.sum, one),
    )
    version_starts = window.scan(
        with_previous.filter(~profile.eqNullSafe(F.col("previous"))).drop("previous"),
        earlier_versions=sum_before(one),
        following=first_after(F.struct("sent_at", "record_no")),
    )
    return version_starts.select(
        "email",
        (F.col("earlier_versions") + 1).alias("version_no"),
        *VALUE_FIELDS,
        F.col("sent_at").alias("valid_from"),
        F.col("following.sent_at").alias("valid_to"),
        (F.coalesce("following.record_no", "all_records") - F.col("record_no")).alias(
            "records"
        ),
    )


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each profile, with its validity interval."""
    history = build_version_history(Dataset(spark, data_dir).archive())
    return save_table(history, job_folder(spark, "profile_versions"))
