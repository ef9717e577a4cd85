"""Record-level expressions for profiles."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import equals_ignoring_ascii_case, is_non_empty
from rosterflow.schemas import FIELD_TYPES, VALUE_FIELDS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def has_key(key: Sequence[str]) -> Column:
    """Return true if the record has a valid primary key: no key field is null or empty."""
    return all_of(
        is_non_empty(field) if FIELD_TYPES[field] == "string" else F.isnotnull(field)
        for field in key
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash (``high`` and ``low``) to shuffle in place of wide columns.

    ``xxhash64`` skips nulls, so a null indicator is hashed along with each column.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def differing_fields(left: str, right: str) -> Column:
    """Return the comma-separated names of fields that differ between two structs, empty if none.

    The comparison is null-safe and NaN equals NaN. The email is the key and is not compared.
    """
    exprs = (
        f"IF({left}.{field} <=> {right}.{field}, NULL, '{field}')"
        for field in VALUE_FIELDS
    )
    return F.concat_ws(",", *map(F.expr, exprs))


def gender_counts() -> list[Column]:
    """Return the ``female`` and ``male`` count aggregates, ignoring ASCII case."""
    return [
        F.count_if(equals_ignoring_ascii_case("gender", gender)).alias(gender)
        for gender in ("female", "male")
    ]
