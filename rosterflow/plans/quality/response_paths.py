"""Infer the profile service's undeclared schema from all of its responses."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schemas import PROFILE_PATHS
from rosterflow.sources.dataset import Dataset

_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[\s,\]}])"
# Matches up to and including the next string or number value. Each match is anchored to the end of
# the previous one, so key text is never mistaken for a value and malformed JSON stays malformed.
NEXT_VALUE_PATTERN = rf'\G((?:[^-"0-9]++|"{_STRING_CONTENT_PATTERN}"\s*+:)*+)(?:("){_STRING_CONTENT_PATTERN}(")|{_NUMBER_PATTERN})'

LEAF_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def count_json_paths(responses: DataFrame) -> DataFrame:
    """Count requests by each leaf path and JSON type found in their first result.

    Bodies are first reduced to their shape by replacing every string and number value with zero.
    There are few distinct shapes, and only those need to be traversed and exploded into paths.
    """
    shape = F.regexp_replace("body", NEXT_VALUE_PATTERN, r"$1$2\0$3")
    shapes = (
        responses.select("request_id", "fetched_at", shape.alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return (
        shapes.select("*", F.inline(_extract_leaf_paths(F.col("shape"))))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_read", F.col("json_path").isin(*PROFILE_PATHS.values()))
    )


def _extract_leaf_paths(body: Column) -> Column:
    """Return the distinct leaf (json_path, json_type) pairs at any depth of the first result."""

    def parse_first_result(text: str | None) -> dict:
        try:
            document = json.loads(text or "")
        except (ValueError, RecursionError):
            return {}
        match document:
            case {"results": [dict() as result, *_]}:
                return result
        return {}

    def collect_leaf_paths(text: str | None) -> list[dict[str, str]]:
        leaves = set()
        stack = list(parse_first_result(text).items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack.extend((f"{path}.{key}", child) for key, child in value.items())
            elif isinstance(value, list):
                stack.extend((f"{path}[]", child) for child in value)
            else:
                leaves.add((path, LEAF_TYPES[type(value)]))
        return [
            {"json_path": path, "json_type": json_type} for path, json_type in leaves
        ]

    @F.pandas_udf("array<struct<json_path: string, json_type: string>>")
    def leaf_paths_udf(bodies: pd.Series) -> pd.Series:
        return bodies.map(collect_leaf_paths)

    return leaf_paths_udf(body)


def response_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path and type in the service's profiles, and whether the producer reads it."""
    return count_json_paths(Dataset(spark, data_dir).responses())
