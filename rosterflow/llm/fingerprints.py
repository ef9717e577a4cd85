"""Document fingerprints by consistent weighted sampling, with built-in functions only.

A text is a set of words, each weighted by how often it occurs. Two fingerprints agree in a sample
with a probability equal to the generalised Jaccard similarity, sum(min) / sum(max) of the weights.

For each sample and word, Ioffe ("Improved consistent sampling, weighted minhash and L1 sketching",
2010) draws ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, and picks the word of least

    a = c / exp(r * (t - beta + 1)),   where t = floor(ln(weight) / r + beta).

Here those three independent variates are made from three exponential ones, ``x``, ``y`` and ``z``:

    c = x + y,   r = z + ln(c / x),   beta = z / r.

Then ``a = x * exp(-r * t)``. Most words occur once and have ``t = 0``, so they are ranked by a hash
alone, and logarithms are taken only for the others. The least ``a`` stands for its word and ``t``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.corpus import NON_WHITESPACE_PATTERN, text_or_empty
from rosterflow.operators.columns import with_column_once

# So many samples are drawn per row of the aggregation, which keeps its generated code small.
BLOCK_SAMPLES = 8
HEX_DIGITS_PER_SAMPLE = 4


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """One row per distinct ``keys``, with the hexadecimal ``fingerprint`` of its text.

    Case, word order and the kind of white space do not matter. All texts without words have one
    fingerprint. Rows with the same keys count as one text, with each word's greatest weight.
    """
    return fingerprint_terms(term_weights(docs, keys), keys, samples)


def term_weights(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``term`` and ``weight`` for each distinct word of each row, or the empty term.

    Equal words are counted as runs in the row's sorted words, which needs no shuffle.
    """
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(rf"{NON_WHITESPACE_PATTERN}|\A(?=\s*+\z)"), 0
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words")),
        lambda place: ~F.get("words", place).eqNullSafe(F.get("words", place - 1)),
    )
    start, end = (F.get("starts", F.col("run") + offset) for offset in (0, 1))
    return (
        docs.select(*keys, F.sort_array(words).alias("words"))
        .withColumn("starts", starts)
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.size("starts") - 2)))
        .select(
            *keys, F.get("words", start).alias("term"), (end - start).alias("weight")
        )
    )


def fingerprint_terms(
    terms: DataFrame, keys: Sequence[str], samples: int = 64
) -> DataFrame:
    """The ``fingerprint`` per ``keys`` of any rows of ``term`` and positive ``weight``."""
    if samples <= 0 or samples % BLOCK_SAMPLES:
        raise ValueError(f"samples must be a positive multiple of {BLOCK_SAMPLES}")
    log_weight = F.when(F.col("weight") != 1, F.log("weight")).alias("log_weight")
    per_term = F.struct(F.xxhash64("term").alias("seed"), log_weight)
    drawn = with_column_once(terms.filter("weight > 0"), "term", per_term).select(
        *keys, "term.*"
    )
    drawn = drawn.withColumn(
        "block", F.explode(F.lit(list(range(0, samples, BLOCK_SAMPLES))))
    )
    digits = [
        _to_hex_digits(_min_sample_key(F.col("block") + offset))
        for offset in range(BLOCK_SAMPLES)
    ]
    blocks = drawn.groupBy(*keys, "block").agg(F.concat(*digits).alias("digits"))
    ordered = F.sort_array(F.collect_list(F.struct("block", "digits")))["digits"]
    return blocks.groupBy(*keys).agg(
        F.lower(F.array_join(ordered, "")).alias("fingerprint")
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree."""
    sample = F.lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}")
    equal = F.zip_with(
        *(F.regexp_extract_all(f, sample, 0) for f in (one, other)), F.equal_null
    )
    return F.size(F.array_remove(equal, False)) * HEX_DIGITS_PER_SAMPLE / F.length(one)


def _min_sample_key(sample: Column) -> Column:
    """The aggregate that gives the least ``a`` of one sample."""
    uniforms = [_uniform_hash(3 * sample + stream) for stream in range(3)]
    # Null for a weight of 1, which spares those rows everything that is computed from it.
    weighted = F.when(F.col("log_weight").isNotNull(), 1.0)
    x, y, z = (-F.log(weighted * uniform) for uniform in uniforms)
    c = x + y
    r = z + F.log(c / x)
    beta = z / r
    t = F.floor(F.col("log_weight") / r + beta)
    of_single_words = -F.log(F.max(F.when(F.col("log_weight").isNull(), uniforms[0])))
    return F.least(F.min(x * F.exp(-r * t)), of_single_words)


def _uniform_hash(stream: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the term and the stream."""
    return (F.shiftrightunsigned(F.xxhash64("seed", stream), 12) + 0.5) * 2.0**-52


def _to_hex_digits(key: Column) -> Column:
    short = F.shiftrightunsigned(F.xxhash64(key), 64 - 4 * HEX_DIGITS_PER_SAMPLE)
    return F.lpad(F.hex(short), HEX_DIGITS_PER_SAMPLE, "0")
