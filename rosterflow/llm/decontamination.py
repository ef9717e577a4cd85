"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item of ten shingles has almost no Jaccard similarity with a book that quotes it, so signatures
of one fixed length would never collide. Here the signatures follow the sizes:

- Items are partitioned by their number of shingles, in powers of two. An item's signature is its
  ``k`` smallest shingle hashes, where ``k`` follows from the partition's upper size: a little more
  than the shingles that a document may lack and still reach the threshold.
- A document's signature is its smallest hashes too: all up to the largest in any item's signature.

A pair is a candidate if enough of the item's minima are in the document's signature. As ``k``
exceeds what may be missing, no contained item escapes. Candidates are verified on the shingles
themselves. Only built-in functions run.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    keyed,
    filter_by_document_keys,
    explode_shingles,
    materialize,
    text_or_empty,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A candidate shares at least this many minima, so that one stock phrase is not enough.
MIN_SHARED_MINHASHES = 3


def find_contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The pairs in which a document holds at least ``threshold`` of an item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``text_hash``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and their ratio ``containment``; repeated rows give one
    pair. Words are runs of letters and digits in lower case. An item shorter than a shingle must
    occur as a whole, and one without words, or with a null text, is in no document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    named = items.select("item_id", _extract_words()).withColumn(
        "item", F.xxhash64("words")
    )
    index = materialize(item_signatures(named, shingle_words, threshold))
    widths, ceiling = index.agg(
        F.collect_set("width"), F.max(F.array_max("minima"))
    ).first()
    widths = sorted(widths) or [shingle_words]

    signatures = (
        _document_shingles(docs, widths)
        .filter(F.col("hash") <= ceiling)
        .drop("shingle")
    )
    candidates = materialize(_find_candidate_pairs(signatures, index))
    suspects = _document_shingles(filter_by_document_keys(docs, candidates), widths)
    shared = _count_shared_shingles(suspects, candidates, index)
    verified = shared.filter(F.col("shared_shingles") >= F.col("needed"))
    return verified.join(
        materialize(named.select("item", "item_id").distinct()), "item"
    ).select(
        *DOCUMENT_KEY,
        "item_id",
        F.col("size").cast("long").alias("item_shingles"),
        "shared_shingles",
        (F.col("shared_shingles") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows that contain no item, with all their columns unchanged. Repeated rows stay."""
    found = find_contained_items(docs, items, shingle_words, threshold)
    return filter_by_document_keys(
        docs, materialize(found.select(*DOCUMENT_KEY).distinct()), listed=False
    )


def item_signatures(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """For each distinct ``item`` with ``words``: its shingles, size partition and ``minima``."""
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingles = F.transform(
        F.sequence(F.lit(1), F.size("words") - width + 1),
        lambda first: F.array_join(F.slice("words", first, width), " "),
    )
    size = F.size("shingles")
    partition = F.col("partition")
    length = (
        partition - _min_required_shingles(partition, threshold) + MIN_SHARED_MINHASHES
    )
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    return (
        items.filter(F.size("words") > 0)
        .dropDuplicates(["item"])
        .select(
            "item", width.alias("width"), F.array_distinct(shingles).alias("shingles")
        )
        .withColumns({"size": size, "needed": _min_required_shingles(size, threshold)})
        .withColumn("partition", F.pow(2, F.ceil(F.log2(size))).cast("int"))
        .withColumn("minima", F.slice(hashes, 1, length))
    )


def _find_candidate_pairs(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """The pairs that lack no more of the item's minima than they may lack of its shingles."""
    enough = F.size("minima") - (F.col("size") - F.col("needed"))
    minima = index.select(
        "item", enough.alias("enough"), F.explode("minima").alias("hash")
    )
    return (
        signatures.join(broadcast_if_small(minima), "hash")
        .groupBy(*DOCUMENT_KEY, "item", "enough")
        .agg(F.count_distinct("hash").alias("shared"))
        .filter(F.col("shared") >= F.col("enough"))
        .select(*DOCUMENT_KEY, "item")
    )


def _count_shared_shingles(
    suspects: DataFrame, candidates: DataFrame, index: DataFrame
) -> DataFrame:
    """Count, per candidate, the item's shingles that the document has letter for letter."""
    of_items = index.select(
        "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    hashes = broadcast_if_small(of_items.select(F.xxhash64("shingle").alias("hash")))
    document = F.struct(*DOCUMENT_KEY).alias("document")
    present = (
        suspects.join(hashes, "hash", "left_semi")
        .select(document, "shingle")
        .distinct()
    )
    return (
        candidates.select("*", document)
        .join(of_items, "item")
        .join(present, ["document", "shingle"], "left_semi")
        .groupBy(*DOCUMENT_KEY, "item", "size", "needed")
        .agg(F.count("*").alias("shared_shingles"))
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    words = keyed(docs, _extract_words())
    shingles = reduce(
        DataFrame.union, (explode_shingles(words, width) for width in widths)
    )
    return shingles.select(
        *DOCUMENT_KEY, "shingle", F.xxhash64("shingle").alias("hash")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _min_required_shingles(size: Column, threshold: float) -> Column:
    # The product of doubles can lie just above the whole number that it stands for.
    return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1)).cast("int")
