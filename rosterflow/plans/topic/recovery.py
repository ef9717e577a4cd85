"""Recover profiles that are present in the payload but that the consumer decodes as nulls.

This happens when a producer double-encodes a record, wraps records in an array, or uses different
key casing. No values are inferred: all come directly from the payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_values import as_int, is_number, is_string
from rosterflow.functions.text import ascii_lower, is_non_empty
from rosterflow.operators.columns import with_column_once
from rosterflow.operators.messages import decode, encode_record, payload_text
from rosterflow.schemas import (
    COORDINATES,
    POSITION_COLUMNS,
    PROFILE_TOPIC,
    RECORD_FIELDS,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable, Sink
from rosterflow.sources.topics import (
    FolderTopic,
    Topic,
    decode_int_header,
    encode_int_headers,
)
from rosterflow.workspace import cached, job_folder

RETRY_TOPIC = f"{PROFILE_TOPIC}_retry"
SOURCE_HEADERS = (*POSITION_COLUMNS, "element_index")


def recover_records(messages: DataFrame) -> DataFrame:
    """Return one row per payload object that has an email, matching keys case-insensitively.

    Each row has the message's position and timestamp, the ``element_index`` and the nine fields.
    """
    document = F.try_parse_json(payload_text())
    content = F.when(is_string(document), document.cast("string")).otherwise(
        payload_text()
    )
    # Variant parsing is needed to distinguish objects in an array from strings that contain JSON.
    objects = F.zip_with(
        F.from_json("content", "array<string>"),
        F.try_variant_get(
            F.try_parse_json("content"), "$", "array<map<string, variant>>"
        ),
        lambda text, as_object: F.when(as_object.isNotNull(), text),
    )
    elements = F.posexplode(F.coalesce(objects, F.array("content")))
    candidates = messages.withColumn("content", content).select(
        *POSITION_COLUMNS, "msg_timestamp", elements.alias("element_index", "element")
    )
    entries = F.zip_with(
        F.map_entries(F.from_json("element", "map<string, string>")),
        F.map_values(F.from_json("element", "map<string, variant>")),
        lambda entry, raw_value: F.struct(
            ascii_lower(entry["key"]).alias("field"),
            entry["value"].alias("text"),
            raw_value.alias("sent"),
        ),
    )
    records = with_column_once(candidates, "entries", entries).select(
        *SOURCE_HEADERS,
        "msg_timestamp",
        *(_extract_field(name).alias(name) for name in RECORD_FIELDS),
    )
    return records.filter(is_non_empty("email"))


def _extract_field(name: str) -> Column:
    """Return the first non-null value for ``name``, ignoring case, if its type is compatible."""
    match = F.expr(
        f"get(filter(entries, it -> it.field = '{name}' AND it.text IS NOT NULL), 0)"
    )
    if name in COORDINATES:
        return F.when(is_number(match["sent"]), match["sent"].try_cast("double"))
    return as_int(match["sent"]) if name == "postcode" else match["text"]


def recover(messages: DataFrame, retry_topic: Topic, dead_letter_sink: Sink) -> None:
    """Recover and republish records from messages that decode with a null email.

    The new messages are well formed, keep the original timestamp and record their source in
    headers. Messages with no recoverable record are written unchanged to ``dead_letter_sink``.
    """
    without_email = decode(messages, ["email"]).filter(F.isnull("email")).drop("email")
    with cached(without_email) as malformed, cached(
        recover_records(malformed)
    ) as records:
        retry_topic.write(
            records.select(
                "msg_timestamp",
                encode_record().alias("msg_value"),
                encode_int_headers(**{name: F.col(name) for name in SOURCE_HEADERS}),
            )
        )
        dead_letter_sink.write(
            malformed.join(records, list(POSITION_COLUMNS), "left_anti")
        )


def recover_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recoverable profiles to a retry topic; return them with their source positions."""
    folder = job_folder(spark, "recover_lost_records", per_run=True)
    retry_topic = FolderTopic(spark, f"{folder}/retry", RETRY_TOPIC, headers=True)
    dead_letter_sink = ParquetTable(spark, f"{folder}/unrecoverable")
    recover(Dataset(spark, data_dir).topic().read(), retry_topic, dead_letter_sink)
    return decode(retry_topic.read()).select(
        *(decode_int_header(name).alias(name) for name in POSITION_COLUMNS),
        decode_int_header("element_index").cast("int").alias("element_index"),
        *RECORD_FIELDS,
    )
