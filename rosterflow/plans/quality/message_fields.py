"""Check producer payloads against the nine-field schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_values import as_int, has_value, is_number, parse_object
from rosterflow.functions.times import utc_day
from rosterflow.operators.columns import with_column_once
from rosterflow.operators.messages import payload_text
from rosterflow.schemas import COORDINATES, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset


def compute_field_quality(messages: DataFrame) -> DataFrame:
    """Count messages per day and field as unreadable, absent, null, wrong type or readable.

    All counts come from a single parse and aggregation, and only the daily rows are unpivoted.
    """
    count_exprs, field_structs = [], []
    for field in RECORD_FIELDS:
        raw_value = F.col(f"sent.{field}")
        count_exprs += [
            F.count(raw_value).alias(f"{field}_present"),
            F.count_if(F.is_variant_null(raw_value)).alias(f"{field}_null"),
            F.count_if(_is_readable(field, raw_value)).alias(f"{field}_readable"),
        ]
        field_structs.append(f"""struct('{field}' AS field_name,
                       messages - objects AS unreadable,
                       objects - {field}_present AS absent,
                       {field}_null AS explicit_null,
                       {field}_present - {field}_null - {field}_readable AS wrong_type,
                       {field}_readable AS readable)""")
    parsed = parse_object(
        payload_text(), ", ".join(f"{field} variant" for field in RECORD_FIELDS)
    )
    return (
        with_column_once(messages, "sent", parsed)
        .groupBy(utc_day("msg_timestamp").alias("utc_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count("sent").alias("objects"),
            *count_exprs,
        )
        .selectExpr("utc_day", f"inline(array({', '.join(field_structs)}))")
    )


def _is_readable(field: str, raw_value: Column) -> Column:
    if field in COORDINATES:
        return is_number(raw_value)
    return (
        as_int(raw_value).isNotNull() if field == "postcode" else has_value(raw_value)
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count top-level keys by topic and JSON type, with first and last seen timestamps."""
    entries = F.try_variant_get(
        F.try_parse_json(payload_text()), "$", "map<string, variant>"
    )
    return (
        messages.select("*", F.explode(entries).alias("json_key", "sent"))
        .withColumn("spark_type", F.schema_of_variant("sent"))
        .groupBy("topic", "json_key", _json_type().alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("json_key").isin(*RECORD_FIELDS))
    )


def _json_type() -> Column:
    """Return the JSON type of ``sent``. Detecting integers over 64 bits requires the raw text."""
    return F.expr("""CASE WHEN spark_type = 'STRING' THEN 'string'
                WHEN spark_type = 'BIGINT' THEN 'integer'
                WHEN spark_type = 'BOOLEAN' THEN 'boolean'
                WHEN spark_type = 'VOID' THEN 'null'
                WHEN spark_type LIKE 'ARRAY%' THEN 'array'
                WHEN spark_type LIKE 'OBJECT%' THEN 'object'
                WHEN abs(CAST(sent AS DOUBLE)) < 9e18 THEN 'decimal'
                WHEN from_json(CAST(msg_value AS STRING), 'map<string, string>')[json_key]
                     RLIKE '^-?[0-9]+$' THEN 'integer'
                ELSE 'decimal' END""")


def message_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumer nulls by cause: unreadable payload, absent key, JSON null or wrong type."""
    return compute_field_quality(Dataset(spark, data_dir).topic().read())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types in each topic to detect producer schema drift."""
    return detect_schema_drift(Dataset(spark, data_dir).topic(name=None).read())
