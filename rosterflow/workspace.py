"""Working directories on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss and give Spark size statistics for planning the next step.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rosterflow.settings import OUTPUT_SETTING, session_settings
from rosterflow.sources.folders import Folder, write_files
from rosterflow.sources.tables import new_label

CACHE_SETTINGS = {
    # Let AQE coalesce cached partitions, or small results write one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit memory use: a task buffers many cached batches while writing, and payload rows are wide.
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
}


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterflow-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory that lasts until the application ends."""
    folder = Folder(spark, f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


def job_folder(spark: SparkSession, job_name: str, per_run: bool = False) -> str:
    """Return the directory for a built-in job's topics, tables and checkpoint.

    Defaults to a :func:`work_folder`. If ``spark.rosterflow.outputDir`` is set, each job gets a
    stable path under it, so streams resume from their checkpoints and tables are overwritten.
    Jobs that populate a new topic set ``per_run`` to get a separate directory for each run.
    """
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    if output_dir is None:
        return work_folder(spark, job_name)
    return (
        f"{output_dir}/{job_name}/{new_label()}"
        if per_run
        else f"{output_dir}/{job_name}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a scan that is valid until the application ends.

    Stage the unique-key side of a join whose other side may have hot keys. Spark then broadcasts
    it only if its actual size allows, and otherwise splits the skewed partitions, which it cannot
    do while that side is an aggregate on the join key.
    """
    return _write_and_read(rows, work_folder(rows.sparkSession, "stage"))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stage` whose staged data is deleted on context exit."""
    folder = Folder(spark, f"{shared_root(spark)}/stages-{uuid.uuid4().hex}")
    folder.create_temporary()
    try:
        yield lambda rows: _write_and_read(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context for writing multiple outputs. Lost blocks are recomputed.

    Each row is persisted to executor disk as a single struct. With so few reads, it is not worth
    compressing each column or taking memory from concurrent sorts.
    """
    with session_settings(rows.sparkSession, CACHE_SETTINGS):
        cached_df = rows.select(F.struct("*").alias("row")).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            yield cached_df.select("row.*")
        finally:
            cached_df.unpersist()


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) that can be read without Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def _write_and_read(rows: DataFrame, new_path: str) -> DataFrame:
    write_files(rows, new_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_path)
