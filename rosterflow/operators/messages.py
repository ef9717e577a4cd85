"""Encode profile records as message payloads and decode them.

All transformations are projections, so they need no shuffle and work in both batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import json_values
from rosterflow.functions.text import is_non_empty
from rosterflow.operators.columns import with_column_once
from rosterflow.schemas import COORDINATES, FIELD_TYPES, RECORD_FIELDS


def encode_record() -> Column:
    """Encode the nine record fields as a strictly valid UTF-8 JSON object with every key present.

    JSON cannot represent NaN or infinity, so non-finite coordinates are written as null.
    """
    fields = [
        (
            F.when(json_values.is_finite(F.col(field)), F.col(field)).alias(field)
            if field in COORDINATES
            else field
        )
        for field in RECORD_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def payload_text() -> Column:
    """Return the message value as a UTF-8 string."""
    return F.col("msg_value").cast("string")


def parse_payloads(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Parse ``fields`` into a ``record`` struct, which is null unless the payload is a JSON object.

    The postcode is parsed as a variant: many are strings, and parsing those as integers would
    incur an exception for each one.
    """
    types = {**FIELD_TYPES, "postcode": "variant"}
    schema = ", ".join(f"{field} {types[field]}" for field in fields)
    return with_column_once(
        messages, "record", json_values.parse_object(payload_text(), schema)
    )


def record_field(field: str) -> Column:
    """Extract a field from the :func:`parse_payloads` ``record``, typed for the serving table."""
    value = F.expr(f"record.{field}")
    if field == "postcode":
        return json_values.as_int(value).alias(field)
    if field not in COORDINATES:
        return value
    # Spark's parser also accepts the strings "NaN" and "Infinity", so reparse non-finite values.
    raw_value = json_values.extract_variant(payload_text(), field)
    is_null_or_finite = value.isNull() | json_values.is_finite(value)
    return (
        F.when(is_null_or_finite, value)
        .when(json_values.is_number(raw_value), value)
        .alias(field)
    )


def decode(messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Add the typed ``fields`` of each payload as columns, keeping every message.

    Keys are case-sensitive. A postcode must be a 32-bit JSON integer and a coordinate a JSON
    number; otherwise only that field is null. If the payload is not a JSON object, all fields are
    null. Request only the fields you need: the parser skips the rest without building their values.
    """
    return parse_payloads(messages, fields).select(
        *messages.columns, *map(record_field, fields)
    )


def decode_keyed(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Decode ``fields`` and the email key, keeping only messages with a non-empty email."""
    return decode(messages, list(dict.fromkeys([*fields, "email"]))).filter(
        is_non_empty("email")
    )


def decode_lossless(messages: DataFrame) -> DataFrame:
    """Decode a producer's messages losslessly, with string postcodes and 64-bit coordinates."""
    types = {
        **FIELD_TYPES,
        "postcode": "variant",
        **dict.fromkeys(COORDINATES, "double"),
    }
    schema = ", ".join(f"{field} {data_type}" for field, data_type in types.items())
    postcode = F.col("postcode")
    return messages.select(
        F.inline(F.array(F.from_json(payload_text(), schema)))
    ).select(
        "full_name",
        "gender",
        "location",
        "city",
        "country",
        json_values.preserve_decimal_point(postcode).cast("string").alias("postcode"),
        json_values.is_number(postcode).alias("postcode_is_number"),
        *COORDINATES,
        "email",
    )
