"""Upsert the topic's messages into a pre-populated serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.operators.keyed import latest_per_key
from rosterflow.schemas import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    SERVED_SCHEMA,
    VALUE_FIELDS,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import KeyedTable, ParquetTable
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import rejects_table, start_upsert
from rosterflow.workspace import job_folder

STORED_SCHEMA = (
    f"{SERVED_SCHEMA}, {POSITION_SCHEMA}, was_loaded boolean, had_message boolean"
)


class ServingTable:
    """A table keyed by email, initialized from a snapshot and then updated by message upserts.

    A snapshot row has no partition or offset, so any message at or after its ``updated_at``
    replaces it. Opening the table fails unless it exists with the expected columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        _require_columns(ParquetTable(spark, path).read(), STORED_SCHEMA)
        self._table = KeyedTable(spark, path, STORED_SCHEMA, _keep_latest_write)

    @classmethod
    def create(cls, served: DataFrame, path: str) -> "ServingTable":
        """Copy ``served``, which has one row per email, to a new table at ``path``."""
        _require_columns(served, SERVED_SCHEMA)
        target = ParquetTable(served.sparkSession, path)
        if target.version():
            raise FileExistsError(f"There already is a table at {path}")
        target.write(_to_stored_schema(served, was_loaded=True))
        return cls(served.sparkSession, path)

    def write(self, records: DataFrame, label: str | None = None) -> None:
        """Upsert decoded messages into the table."""
        writes = records.withColumnRenamed("msg_timestamp", "updated_at")
        self._table.write(_to_stored_schema(writes, was_loaded=False), label)

    def read(self) -> DataFrame:
        """Return the current rows, each with its ``outcome`` relative to the initial snapshot."""
        outcome = (
            F.when(~F.col("was_loaded"), "inserted")
            .when(F.isnotnull("msg_offset"), "updated")
            .when(F.col("had_message"), "kept")
            .otherwise("untouched")
        )
        df = self._table.read()
        return df.select("email", *VALUE_FIELDS, "updated_at", outcome.alias("outcome"))


def _to_stored_schema(df: DataFrame, was_loaded: bool) -> DataFrame:
    flags = {"was_loaded": F.lit(was_loaded), "had_message": F.lit(not was_loaded)}
    return df.withColumns(flags).to(StructType.fromDDL(STORED_SCHEMA))


def _keep_latest_write(writes: DataFrame) -> DataFrame:
    return latest_per_key(
        writes,
        ["email"],
        ["updated_at", *POSITION_COLUMNS],
        was_loaded=F.bool_or("was_loaded"),
        had_message=F.bool_or("had_message"),
    )


def _require_columns(df: DataFrame, schema: str) -> None:
    expected = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    }
    if missing := expected - set(df.dtypes):
        raise ValueError(f"Not a serving table; it lacks the columns {sorted(missing)}")


def ingest_into_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the serving table; return it with each row's outcome."""
    folder = job_folder(spark, "ingest_into_served")
    dataset = Dataset(spark, data_dir)
    path = f"{folder}/profiles"
    is_loaded = ParquetTable(spark, path).version() > 0
    table = (
        ServingTable(spark, path)
        if is_loaded
        else ServingTable.create(dataset.served(), path)
    )
    rejects = rejects_table(spark, f"{folder}/rejects")
    run = StreamRun(f"{folder}/checkpoint")
    start_upsert(dataset.topic(), table, rejects, run).awaitTermination()
    return table.read()
