"""A distributed Bloom filter stored as a table, so it need not fit on a single machine.

The filter is split into blocks of eight 64-bit words, one block per row. Each value hashes to one
block and one bit in each of its words (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). It is built with an aggregation and probed with a join on the
block number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = tuple(f"word_{index}" for index in range(8))
# At 80 bytes per row, this uses 2.5 bytes per value for a false positive rate of about 0.1%.
VALUES_PER_BLOCK = 32
# Broadcast filters of up to 160 MB.
MAX_BROADCAST_BLOCKS = 2_000_000


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter on ``column`` as rows of ``block_no``, ``blocks`` (the total) and ``word_*``."""
    n_blocks = df.count() // VALUES_PER_BLOCK + 1
    word_aggs = (F.expr(f"bit_or({_bit_mask_sql(word)}) AS {word}") for word in WORDS)
    grouped = _with_bloom_hashes(
        df.filter(F.isnotnull(column)), column, n_blocks
    ).groupBy("block_no")
    return grouped.agg(F.lit(n_blocks).cast("bigint").alias("blocks"), *word_aggs)


def with_membership(
    df: DataFrame, column: str, bloom_filter: DataFrame, answer: str
) -> DataFrame:
    """Add a membership column named by ``answer``, with rare false positives and no false negatives.

    A filter that is too large to broadcast falls back to a shuffle join. Spark splits partitions
    skewed by hot keys, provided that ``bloom_filter`` is a stored table.
    """
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df.withColumn(answer, F.lit(False))
    if first_block["blocks"] <= MAX_BROADCAST_BLOCKS:
        bloom_filter = F.broadcast(bloom_filter)
    probed = _with_bloom_hashes(df, column, first_block["blocks"]).join(
        bloom_filter, "block_no", "left"
    )
    return probed.select(*df.columns, _has_all_bits().alias(answer))


def _with_bloom_hashes(df: DataFrame, column: str, n_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block_no": F.pmod(F.xxhash64(F.lit("block"), column), F.lit(n_blocks)),
            "bit_choice": F.xxhash64(F.lit("bits"), column),
        }
    )


def _bit_mask_sql(word: str) -> str:
    return f"shiftleft(1L, int(shiftright(bit_choice, {6 * WORDS.index(word)}) & 63))"


def _has_all_bits() -> Column:
    all_set_sql = " AND ".join(
        f"({word} & {_bit_mask_sql(word)}) != 0" for word in WORDS
    )
    return F.expr(f"coalesce({all_set_sql}, false)")
