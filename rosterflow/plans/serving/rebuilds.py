"""Rebuild the serving table from its write history and reconcile it with the current table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.records import differing_fields
from rosterflow.functions.text import is_non_empty
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.keyed import last_known_values, latest_per_key
from rosterflow.operators.messages import decode_keyed
from rosterflow.schemas import POSITION_COLUMNS, RECORD_FIELDS, VALUE_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder

DEFAULT_CUT_OFF = datetime(2024, 9, 18, 9, tzinfo=UTC)
# Writes from outside the topic have no partition or offset, so messages win timestamp ties.
WRITE_ORDER = ("updated_at", *POSITION_COLUMNS)


def messages_to_writes(messages: DataFrame) -> DataFrame:
    """Convert messages with a usable email key to serving rows with their partition and offset."""
    return decode_keyed(messages).select(
        *RECORD_FIELDS, F.col("msg_timestamp").alias("updated_at"), *POSITION_COLUMNS
    )


def merge_by_field(served: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert messages into a serving table without overwriting existing values with nulls."""
    writes = served.unionByName(messages_to_writes(messages), allowMissingColumns=True)
    return last_known_values(
        writes, ["email"], WRITE_ORDER, [*VALUE_FIELDS, "updated_at"]
    )


def table_as_of(
    archive: DataFrame, messages: DataFrame, cut_off: datetime
) -> DataFrame:
    """Rebuild the serving table from writes before ``cut_off``, adding each row's ``origin``."""
    archived = archive.filter(
        (F.col("sent_at") < timestamp_literal(cut_off)) & is_non_empty("email")
    )
    topic_writes = messages_to_writes(
        messages.filter(F.col("msg_timestamp") < timestamp_literal(cut_off))
    )
    writes = topic_writes.unionByName(
        archived.withColumnRenamed("sent_at", "updated_at"), allowMissingColumns=True
    )
    origin = F.when(F.isnull("record_id"), "topic").otherwise("archive")
    return latest_per_key(writes, ["email"], [*WRITE_ORDER, "record_id"]).select(
        "email", *VALUE_FIELDS, "updated_at", origin.alias("origin")
    )


def find_discrepancies(archive: DataFrame, served: DataFrame) -> DataFrame:
    """Return a ``finding`` for each email whose served row differs from its latest archived record.

    A row is ``missing`` if absent from the serving table and ``unarchived`` if absent from the
    archive. If fields differ, the served row is ``stale`` (a lost write), in ``conflict``
    (corrupted in place) or ``newer`` (edited later).
    """
    fields = F.struct(*VALUE_FIELDS)
    records = archive.filter(is_non_empty("email"))
    expected = latest_per_key(records, ["email"], ["sent_at", "record_id"])
    joined = expected.select(
        "email", "record_id", "sent_at", fields.alias("expected")
    ).join(
        served.select("email", "updated_at", fields.alias("served")), "email", "full"
    )
    is_matched = F.isnotnull("expected") & F.isnotnull("served")
    differences = F.when(is_matched, differing_fields("expected", "served"))
    finding = (
        F.when(F.isnull("served"), "missing")
        .when(F.isnull("expected"), "unarchived")
        .when(F.col("updated_at") < F.col("sent_at"), "stale")
        .when(F.col("updated_at") == F.col("sent_at"), "conflict")
        .otherwise("newer")
    )
    return joined.filter(~differences.eqNullSafe("")).select(
        "email",
        finding.alias("finding"),
        differences.alias("differing_fields"),
        "record_id",
        "updated_at",
    )


def merge_keeping_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the serving table field by field; write and return the new table."""
    dataset = Dataset(spark, data_dir)
    merged = merge_by_field(dataset.served(), dataset.topic().read())
    return save_table(merged, job_folder(spark, "merge_keeping_values"))


def restore_as_of(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Rebuild the serving table as of a point in time from the archive and the topic."""
    dataset = Dataset(spark, data_dir)
    restored = table_as_of(dataset.archive(), dataset.topic().read(), cut_off)
    return save_table(restored, job_folder(spark, "restore_as_of"))


def reconcile_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table against the archive and return the discrepancies."""
    dataset = Dataset(spark, data_dir)
    return find_discrepancies(dataset.archive(), dataset.served())
