"""Column-level statistics for a table of profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schemas import FIELD_TYPES
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import create_small_table


def compute_column_stats(records: DataFrame) -> DataFrame:
    """Return each field's null, blank and distinct counts, top value frequency, min and max.

    A blank is an empty or space-only string, or a non-finite coordinate. The statistics after
    ``blank_count`` exclude nulls and blanks. For strings, min and max refer to length.
    """
    field_structs = ", ".join(
        (
            f"struct('{field}' AS column_name, {field} AS text, double(NULL) AS number)"
            if data_type == "string"
            else f"struct('{field}' AS column_name, string(NULL) AS text, double({field}) AS number)"
        )
        for field, data_type in FIELD_TYPES.items()
    )
    frequencies = (
        records.selectExpr(f"inline(array({field_structs}))")
        .groupBy("column_name", "text", "number")
        .agg(F.count("*").alias("times"))
    )
    # Zero-count placeholder rows ensure all nine fields are reported, even for an empty table.
    placeholders = create_small_table(
        records.sparkSession,
        [(field, 0) for field in FIELD_TYPES],
        "column_name string, times int",
    )
    frequency = F.col("times")
    is_blank = F.col("is_blank")
    value_or_length = F.when(~is_blank, F.coalesce("number", F.length("text")))
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .withColumn(
            "is_blank",
            F.coalesce(F.trim("text") == "", F.abs("number") >= float("inf")),
        )
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_blank.isNull(), frequency).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(is_blank, frequency).otherwise(0)).alias("blank_count"),
            F.count_if(~is_blank).alias("distinct_count"),
            F.max(F.when(~is_blank, frequency).otherwise(0)).alias("top_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def served_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, min and max for each serving table column."""
    return compute_column_stats(Dataset(spark, data_dir).served())
