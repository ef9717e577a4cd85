"""String expressions. Only U+0020 counts as a space; other whitespace is preserved."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(column: str) -> Column:
    """Return true if a string column is neither null nor empty. The result is never null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive spaces into one."""
    text = F.col(text) if isinstance(text, str) else text
    # A substring check is much cheaper than running the regex on text with no repeated spaces.
    return F.when(text.contains("  "), F.regexp_replace(text, "  +", " ")).otherwise(
        text
    )


def normalise_spaces(text: Column | str) -> Column:
    """Collapse consecutive spaces and trim leading and trailing ones."""
    return F.trim(collapse_spaces(text))


def normalise(text: Column | str) -> Column:
    """Normalise spaces and lowercase for record matching, preserving accents and Unicode form."""
    return F.lower(normalise_spaces(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def equals_ignoring_ascii_case(column: str, value: str) -> Column:
    """Return true if a string column equals ``value``, ignoring ASCII case."""
    return F.col(column).rlike(rf"(?i)\A{re.escape(value)}\z")
