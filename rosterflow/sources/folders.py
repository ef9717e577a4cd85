"""Directory operations on any file system accessible from the Spark session."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterflow.settings import session_settings

# Limit the micro-batch size per core so that progress is checkpointed while reading a backlog.
BATCH_BYTES_PER_CORE = 1 << 30
# Spark's default timestamp encoding (INT96) has no statistics, so time filters cannot skip files.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# One task reads each row group. Payloads compress so well that it could hold millions of rows.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "100000"}
# Small pages let filters skip more data using page-level min/max statistics.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}


class Folder:
    """A path on local disk, HDFS or another Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created_here = False

    def exists(self) -> bool:
        """Return True if a directory or file exists at the path."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return True if the path is a file."""
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the path does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a slow Py4J round trip per entry.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return [
            path.rpartition("/")[2] for path in path_seq.mkString("\n").splitlines()
        ]

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create a directory that is deleted on application exit. Raise if the path exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        self._created_here = True

    def discard(self) -> None:
        """Delete the directory, only if this instance created it with :meth:`create_temporary`."""
        if not self._created_here:
            raise PermissionError(f"{self.path} is not a temporary folder of this run")
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def rename(self, name: str) -> None:
        """Atomically rename the directory within its parent."""
        target = self._location.getParent().suffix(f"/{name}")
        if self._files.exists(target) or not self._files.rename(self._location, target):
            raise OSError(f"Could not rename {self.path} to {name}")


def write_files(
    df: DataFrame,
    path: str,
    sorted_by: str | None = None,
    partitioned_by: Sequence[str] = (),
) -> None:
    """Append ``df`` to ``path`` as Parquet, sorting by ``sorted_by``, if set, for fast lookups."""
    options = PARQUET_OPTIONS
    if sorted_by:
        df = df.sortWithinPartitions(sorted_by)
        options = options | SMALL_PAGE_OPTIONS
    with session_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.options(**options).partitionBy(*partitioned_by).mode("append").parquet(
            path
        )


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. ``path`` may also be a single file."""
    folder = Folder(spark, path)
    if folder.is_file():
        # Spark's file source requires a directory or a glob, so match the single file with a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", folder.path)
    else:
        folder.create()
    if "maxFilesPerTrigger" not in options:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", str(batch_bytes))
    return spark.readStream.schema(schema).options(**options).parquet(path)
