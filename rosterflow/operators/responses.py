"""Parse, validate and flatten the service's nested JSON responses into profile records.

All transformations are projections, so they need no shuffle and work in both batch and streaming.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import json_values
from rosterflow.operators.columns import with_column_once
from rosterflow.schemas import COORDINATES, PROFILE_PATHS, PROFILE_SCHEMA


@dataclass(frozen=True)
class Spacing:
    """The number of spaces before the last name, and after the house number's comma."""

    name_gap: int = 1
    address_gap: int = 1


SINGLE_SPACING = Spacing()
# Spacing written by legacy producers and found in existing rows of the serving table.
LEGACY_SPACING = Spacing(name_gap=27, address_gap=26)
# Written by legacy producers when a name or address component is JSON null.
NULL_PLACEHOLDER = "None"


def with_results(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into an ``is_object`` flag and a ``results`` array of ``PROFILE_SCHEMA``.

    A field that does not match the schema, such as a street given as a string, becomes null without
    affecting other fields. Spark's typed parser is fast but can misparse what follows such a field,
    so the few bodies it flags as malformed are reparsed as variants.
    """
    body = F.col("body")
    schema = f"results array<{PROFILE_SCHEMA}>"
    variant_fallback = F.try_variant_get(
        F.try_parse_json(body), "$", f"{schema}, unparsed string"
    )
    document = json_values.parse_strictly(
        body, schema, otherwise=lambda _: variant_fallback
    )
    return with_column_once(responses, "document", document).selectExpr(
        *responses.columns, "document IS NOT NULL AS is_object", "document.results"
    )


def with_first_profile(responses: DataFrame) -> DataFrame:
    """Add the columns of :func:`with_results`, the first ``result`` and its twelve fields."""
    return _flatten_profile(
        with_results(responses).withColumn("result", F.get("results", 0)), F.lit(0)
    )


def with_every_profile(responses: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per profile, with its ``result_index`` and twelve fields."""
    exploded = F.posexplode("results").alias("result_index", "result")
    return _flatten_profile(
        with_results(responses).select("*", exploded), F.col("result_index")
    )


def _flatten_profile(df: DataFrame, index: Column) -> DataFrame:
    """Extract the twelve ``result`` fields: strings, numeric coordinates and the raw postcode."""

    def parse_coordinate(axis: str) -> Column:
        results = json_values.extract_variant(F.col("body"), "results").try_cast(
            "array<variant>"
        )
        raw_value = F.try_variant_get(
            F.get(results, index), f"$.{PROFILE_PATHS[axis]}", "variant"
        )
        return json_values.number_from_text(raw_fields[axis], raw_value).alias(axis)

    raw_fields = {
        name: F.expr(f"result.{path}") for name, path in PROFILE_PATHS.items()
    }
    postcode = raw_fields["postcode"]
    postcode = F.when(
        json_values.has_value(postcode), json_values.preserve_decimal_point(postcode)
    )
    converted = F.struct(
        postcode.alias("postcode"), *map(parse_coordinate, COORDINATES)
    )
    typed_fields = {
        name: F.expr(f"converted.{name}") for name in ("postcode", *COORDINATES)
    }
    return with_column_once(df, "converted", converted).withColumns(
        raw_fields | typed_fields
    )


def is_valid() -> Column:
    """Check that all twelve profile fields are non-null and both coordinates are numeric."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in PROFILE_PATHS))


def passes_legacy_validation() -> Column:
    """Apply the legacy producers' looser validation, which allows JSON null except in coordinates.

    Only variants distinguish a JSON null from a missing key, so invalid bodies are reparsed.
    """
    has_every_key = " AND ".join(
        f"try_variant_get(sent, '$.results[0].{path}') IS NOT NULL"
        for path in PROFILE_PATHS.values()
    )
    return is_valid() | F.expr(f"""latitude IS NOT NULL AND longitude IS NOT NULL
            AND exists(array(try_parse_json(body)), sent -> {has_every_key})""")


def faults() -> Column:
    """Return an array of (json_path, problem) errors for a :func:`with_first_profile` row."""

    def build_error_sql(path: str, problem: str) -> str:
        return f"named_struct('json_path', '{path}', 'problem', '{problem}')"

    def build_check_sql(name: str, path: str) -> str:
        error = build_error_sql(path, "missing")
        if name in COORDINATES:
            error = f"IF(result.{path} IS NULL, {error}, {build_error_sql(path, 'not_numeric')})"
        return f"IF({name} IS NULL, {error}, NULL)"

    field_checks = ", ".join(
        build_check_sql(name, path) for name, path in PROFILE_PATHS.items()
    )
    return F.expr(
        f"""CASE WHEN NOT is_object THEN array({build_error_sql("body", "not_json")})
                 WHEN result IS NULL THEN array({build_error_sql("results", "no_result")})
                 ELSE array_compact(array({field_checks})) END"""
    )


def require_valid(profiles: DataFrame) -> DataFrame:
    """Fail the job on any invalid :func:`with_first_profile` row, with its request ID and errors.

    The check is a filter because Spark would prune an unused column.
    """
    errors = F.to_json(faults())
    message = F.format_string(
        "Invalid response to request %d: %s", "request_id", errors
    )
    return profiles.filter(F.when(is_valid(), True).otherwise(F.raise_error(message)))


def valid_profiles(responses: DataFrame) -> DataFrame:
    """Return the valid responses with their first profile. Duplicates are not removed."""
    return with_first_profile(responses).filter(is_valid())


def full_name(spacing: Spacing = SINGLE_SPACING) -> Column:
    """Format the name as ``Ms. First Last``. The title is always followed by a full stop."""
    separator = F.lit(" " * spacing.name_gap)
    return F.concat(
        _value_or_placeholder("title"),
        F.lit(". "),
        _value_or_placeholder("first_name"),
        separator,
        _value_or_placeholder("last_name"),
    )


def street_address(spacing: Spacing = SINGLE_SPACING) -> Column:
    """Format the address as ``12, Street``."""
    separator = F.lit("," + " " * spacing.address_gap)
    return F.concat(
        _value_or_placeholder("street_number"),
        separator,
        _value_or_placeholder("street_name"),
    )


def _value_or_placeholder(name: str) -> Column:
    return F.coalesce(name, F.lit(NULL_PLACEHOLDER))


def flatten(profiles: DataFrame, spacing: Spacing = SINGLE_SPACING) -> DataFrame:
    """Add ``full_name`` and ``location`` to complete the nine message fields."""
    return profiles.withColumns(
        {"full_name": full_name(spacing), "location": street_address(spacing)}
    )
