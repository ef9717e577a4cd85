"""Restore missing, stale or corrupted serving table rows from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.plans.serving.rebuilds import find_discrepancies
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder, stage

# Rows that are newer than the archive or absent from it may be manual edits, so they are preserved.
REPAIRABLE_FINDINGS = ("missing", "stale", "conflict")


def repair_serving_table(archive: DataFrame, served: DataFrame) -> DataFrame:
    """Return the full repaired table; ``repaired`` holds the finding for each restored row."""
    findings = find_discrepancies(archive, served).filter(
        F.col("finding").isin(*REPAIRABLE_FINDINGS)
    )
    to_repair = stage(
        findings.select("email", "record_id", F.col("finding").alias("repaired"))
    )
    restored = (
        archive.join(to_repair.drop("email"), "record_id")
        .withColumnRenamed("sent_at", "updated_at")
        .select(*served.columns, "repaired")
        .dropDuplicates(["email"])
    )
    return served.join(to_repair, "email", "left_anti").unionByName(
        restored, allowMissingColumns=True
    )


def repair_served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table with lost and corrupted rows restored, preserving manual edits."""
    dataset = Dataset(spark, data_dir)
    repaired = repair_serving_table(dataset.archive(), dataset.served())
    return save_table(repaired, job_folder(spark, "repair_served_rows"))
