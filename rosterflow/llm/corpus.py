"""Shared DataFrame helpers for text columns, tokenization, document keys and small joins."""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.columns import with_column_once
from rosterflow.settings import session_settings
from rosterflow.workspace import stage

# Composite key that identifies a document even if its id is null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "text_hash")
# In Spark regular expressions, whitespace is U+0009 to U+000D and U+0020.
NON_WHITESPACE_PATTERN = r"\S+"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_WORD_BYTES = 64
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``columns``, which may reference ``doc_id`` and ``text``."""
    # Codegen evaluates a column at first use, which after an explode would be once per word.
    hashed_df = with_column_once(
        docs.select("doc_id", "text"), "text_hash", F.xxhash64(text_or_empty())
    )
    return hashed_df.select(*DOCUMENT_KEY, *columns)


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents by the CRC-32 of the id. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def ascii_words(pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the text after lowercasing only A-Z."""
    text = text_or_empty()
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, with its ``position``.

    Words are joined by spaces. An array shorter than ``width`` yields a single shingle, and an
    empty array yields an empty shingle.
    """
    last_position = F.greatest(F.size("words") - width, F.lit(0))
    exploded_df = rows.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_position))
    )
    word_cols = (F.get("words", F.col("position") + offset) for offset in range(width))
    return exploded_df.withColumn("shingle", F.concat_ws(" ", *word_cols)).drop("words")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory, clean up their shuffle files, and read them back."""
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        return stage(rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width DataFrame if within the row limit."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_document_keys(
    docs: DataFrame, keys: DataFrame, listed: bool = True
) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is in the materialized ``keys``.

    If ``listed`` is false, return the unmatched rows instead.
    """
    keys = broadcast_if_small(keys.select(*DOCUMENT_KEY))
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        text_hash == keys["text_hash"]
    )
    return docs.join(keys, condition, "left_semi" if listed else "left_anti")


def join_by_document(
    rows: DataFrame, other_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``DOCUMENT_KEY`` using null-safe equality."""
    other_df = other_df.withColumnsRenamed(
        {name: f"other_{name}" for name in DOCUMENT_KEY}
    )
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in DOCUMENT_KEY)
    )
    return rows.join(other_df, condition, how).drop(
        *(f"other_{name}" for name in DOCUMENT_KEY)
    )


def most_frequent_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent words that are short enough to broadcast.

    ``vocabulary`` is a materialized DataFrame with ``word`` and ``count`` columns. The cutoff comes
    from a histogram of at most 512 buckets, which avoids sorting the vocabulary.
    """
    short_words_df = vocabulary.filter(
        F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    )
    bucket = F.floor(8 * F.log2("count"))
    histogram = short_words_df.groupBy(bucket).agg(F.count("*")).collect()
    for cutoff, n_words in sorted(histogram, reverse=True):
        limit -= n_words
        if limit < 0:
            return short_words_df.filter(bucket > cutoff)
    return short_words_df
