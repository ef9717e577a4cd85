"""A validating consumer that routes incomplete or mistyped records to a dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.json_values import has_value
from rosterflow.operators.messages import parse_payloads, payload_text, record_field
from rosterflow.schemas import (
    COORDINATES,
    MESSAGE_ORDER,
    MESSAGE_ORDER_SCHEMA,
    POSITION_COLUMNS,
    RECORD_FIELDS,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable, Sink
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import record_table
from rosterflow.workspace import cached, job_folder

DEAD_LETTER_SCHEMA = (
    f"{MESSAGE_ORDER_SCHEMA}, reason string, field_name string, msg_value binary"
)


def dead_letter_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of messages that failed validation, with their raw payloads."""
    return ParquetTable(spark, path, DEAD_LETTER_SCHEMA)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each message and add the ``reason`` and ``field_name`` of its first failed check.

    Only rejected messages keep their ``msg_value``.
    """
    # Reparse only payloads with a null coordinate, to distinguish wrong types from missing values.
    raw_coordinates = F.from_json(payload_text(), "latitude variant, longitude variant")
    raw_paths = {
        "postcode": "record.postcode",
        **{axis: f"sent.{axis}" for axis in COORDINATES},
    }
    type_checks = (
        F.when(F.isnull(name) & has_value(F.col(path)), name)
        for name, path in raw_paths.items()
    )
    null_checks = (
        F.expr(f"IF({field} IS NULL, '{field}', NULL)") for field in RECORD_FIELDS
    )
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    is_object = F.isnotnull("record")
    reason = (
        F.when(F.zeroifnull(F.octet_length("msg_value")) == 0, "empty")
        .when(~is_object, "not_object")
        .when(F.isnotnull("mistyped"), "wrong_type")
        .when(F.isnotnull("missing"), "missing_field")
    )
    return (
        parse_payloads(messages)
        .select("*", *map(record_field, RECORD_FIELDS))
        .withColumn("sent", F.when(is_object & ~has_coordinates, raw_coordinates))
        .withColumns(
            {"mistyped": F.coalesce(*type_checks), "missing": F.coalesce(*null_checks)}
        )
        .withColumn("reason", reason)
        .select(
            *RECORD_FIELDS,
            *MESSAGE_ORDER,
            "reason",
            F.when(is_object, F.coalesce("mistyped", "missing")).alias("field_name"),
            F.when(F.isnotnull("reason"), F.col("msg_value")).alias("msg_value"),
        )
    )


def start_routing(
    topic: Topic, table: Sink, dead_letters: Sink, run: StreamRun
) -> StreamingQuery:
    """Write valid messages to ``table`` and all others to ``dead_letters``."""

    def route_batch(batch: DataFrame, label: str) -> None:
        is_valid = F.isnull("reason")
        with cached(batch) as validated:
            table.write(
                validated.filter(is_valid).select(*RECORD_FIELDS, *MESSAGE_ORDER), label
            )
            dead_letters.write(validated.filter(~is_valid).drop(*RECORD_FIELDS), label)

    return run.start(validate_messages(topic.stream()), route_batch)


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a record table and a dead-letter table; return the dead letters."""
    folder = job_folder(spark, "route_dead_letters")
    dead_letters = dead_letter_table(spark, f"{folder}/dead_letters")
    start_routing(
        Dataset(spark, data_dir).topic(),
        record_table(spark, f"{folder}/records"),
        dead_letters,
        StreamRun(f"{folder}/checkpoint"),
    ).awaitTermination()
    payload_bytes = F.octet_length("msg_value").cast("bigint").alias("payload_bytes")
    return dead_letters.read().select(
        *POSITION_COLUMNS, "reason", "field_name", payload_bytes
    )
