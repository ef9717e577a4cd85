"""Decode the topic with wider types, for cases where the serving table's types are too lossy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_values import (
    restore_number_format,
    number_from_text,
    extract_variant,
)
from rosterflow.operators.messages import payload_text
from rosterflow.schemas import COORDINATES, POSITION_COLUMNS, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset


def decode_wide(messages: DataFrame) -> DataFrame:
    """Decode messages with postcodes as strings and coordinates, quoted or not, as doubles.

    ``is_object`` indicates whether the payload could be parsed, and ``unknown_keys`` lists keys
    outside the nine record fields. A single parse yields both the keys and the values.
    """

    def decode_field(field: str) -> Column:
        candidates = [F.col(f"last_values.{field}"), F.col("entries")[field]]
        if field not in COORDINATES:
            return restore_number_format(F.coalesce(*candidates), payload_text(), field)
        raw_value = extract_variant(payload_text(), field)
        return F.coalesce(*(number_from_text(text, raw_value) for text in candidates))

    # For duplicate keys, a map lookup returns the first value but standard decoding keeps the last.
    has_duplicate_keys = F.size(F.array_distinct(F.map_keys("entries"))) < F.size(
        "entries"
    )
    as_struct = F.from_json(
        payload_text(), ", ".join(f"{name} string" for name in RECORD_FIELDS)
    )
    unknown_keys = F.array_except(F.map_keys("entries"), F.lit(list(RECORD_FIELDS)))
    parsed = messages.withColumn(
        "entries", F.from_json(payload_text(), "map<string, string>")
    )
    return parsed.withColumn(
        "last_values", F.when(has_duplicate_keys, as_struct)
    ).select(
        *POSITION_COLUMNS,
        F.isnotnull("entries").alias("is_object"),
        *(decode_field(field).alias(field) for field in RECORD_FIELDS),
        F.array_join(F.sort_array(unknown_keys), ",").alias("unknown_keys"),
    )


def decode_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message with string postcodes and full precision, and list unknown keys."""
    return decode_wide(Dataset(spark, data_dir).topic().read())
