"""Expressions for parsing, type-checking and casting JSON values.

A variant is SQL null if its key is missing, and a variant null if the JSON value is ``null``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMERAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# How Spark's JSON parser formats non-finite numbers when reading them as strings.
NON_FINITE_NUMBERS = ('"NaN"', '"Infinity"', '"-Infinity"')
REFORMATTED_NUMBER_PATTERN = r'\A(-?[0-9]+\.[0-9E-]+|"NaN"|"-?Infinity")\z'


def parse_strictly(
    text: Column, schema: str, otherwise: Callable[[Column], Column]
) -> Column:
    """Parse JSON with ``schema``, applying ``otherwise`` to the partial result on any error.

    The struct has an extra corrupt-record field, ``unparsed``, holding the raw text on failure.
    """
    options = {"columnNameOfCorruptRecord": "unparsed"}
    result = F.from_json(
        text, ", ".join(filter(None, [schema, "unparsed string"])), options
    )

    def handle_corrupt_record(parsed: Column) -> Column:
        return F.when(parsed["unparsed"].isNull(), parsed).otherwise(otherwise(parsed))

    # Wrap the result in a single-element array so it is evaluated once, however often it is used.
    return F.transform(F.array(result), handle_corrupt_record)[0]


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object, nulling fields that do not match ``schema``. Return null if malformed.

    Spark's parser can return partial results for malformed JSON, so corrupt records are parsed
    again without a schema to distinguish syntax errors from type mismatches.
    """

    def null_if_malformed(parsed: Column) -> Column:
        is_well_formed = parse_strictly(
            parsed["unparsed"], "", lambda _: F.lit(None)
        ).isNotNull()
        return F.when(is_well_formed, parsed)

    return parse_strictly(text, schema, null_if_malformed)


def has_value(value: Column) -> Column:
    """Return true unless the value is missing or JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Return true for a JSON string and false otherwise."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def is_number(value: Column) -> Column:
    """Return true for a JSON number and false otherwise."""
    return value.isNotNull() & F.schema_of_variant(value).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, which JSON cannot represent."""
    return F.abs(number) < float("inf")


def as_int(value: Column) -> Column:
    """Cast a 32-bit JSON integer to int. Anything else, even ``"12"`` or ``12.0``, becomes null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def extract_variant(document: Column, key: str) -> Column:
    """Extract a top-level variant. Unlike ``parse_json``, this accepts single quotes and NaN."""
    return F.from_json(document, f"{key} variant")[key]


def number_from_text(text: Column, raw_variant: Column) -> Column:
    """Cast a JSON number or quoted decimal that was read as a string to double.

    ``raw_variant`` is evaluated only when a string could be mistaken for NaN or infinity.
    """
    non_finite = F.when(
        is_number(raw_variant), F.btrim(text, F.lit('"')).try_cast("double")
    )
    return F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double")).when(
        text.isin(*NON_FINITE_NUMBERS), non_finite
    )


def restore_number_format(text: Column, document: Column, key: str) -> Column:
    """Restore the original format of a top-level number read as a string, such as ``12.50``."""
    tokens = F.regexp_extract_all(document, F.lit(rf"""{key}["']\s*:\s*([-+.\w]+)"""))
    value = F.btrim(text, F.lit('"')).try_cast("double")
    token = F.get(F.filter(tokens, lambda token: token.try_cast("double") == value), 0)
    maybe_reformatted = (F.ascii(text) <= ord("9")) & text.rlike(
        REFORMATTED_NUMBER_PATTERN
    )
    return F.coalesce(
        F.when(maybe_reformatted & is_number(extract_variant(document, key)), token),
        text,
    )


def preserve_decimal_point(value: Column) -> Column:
    """Convert whole-number decimals to doubles so that ``12.0`` serializes as ``12.0``.

    Spark serializes decimals without trailing zeros, so downstream consumers would otherwise
    receive an integer.
    """
    is_whole_decimal = F.schema_of_variant(value).like("DECIMAL(%,0)")
    had_fraction = is_whole_decimal & value.try_cast("bigint").isNotNull()
    return F.when(had_fraction, value.try_cast("double").cast("variant")).otherwise(
        value
    )
