"""Ingest messages that the consumer skipped without committing them.

They are below a committed offset, so restarting the consumer does not pick them up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.messages import decode
from rosterflow.operators.offset_ranges import committed_offsets, with_coverage
from rosterflow.schemas import POSITION_COLUMNS, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder, stage


def find_skipped_messages(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Return messages below the consumer's current offset that no committed batch covers."""
    candidate_offsets = (
        messages.select(*POSITION_COLUMNS)
        .join(stage(committed_offsets(offset_log)), "msg_partition")
        .filter(F.col("msg_offset") < F.col("start_offset"))
        .drop("start_offset")
    )
    committed_ranges = offset_log.filter(F.isnotnull("committed_at"))
    coverage = with_coverage(
        candidate_offsets, committed_ranges, earliest="committed_at"
    )
    skipped_offsets = stage(
        coverage.filter(F.col("covering_ranges") == 0).select(*POSITION_COLUMNS)
    )
    return messages.join(skipped_offsets, list(POSITION_COLUMNS), "left_semi")


def ingest_skipped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode skipped messages into a separate table and return it."""
    dataset = Dataset(spark, data_dir)
    records = decode(
        find_skipped_messages(dataset.topic().read(), dataset.offset_log())
    )
    path = job_folder(spark, "ingest_skipped_messages")
    return save_table(
        records.select(*POSITION_COLUMNS, "msg_timestamp", *RECORD_FIELDS), path
    )
