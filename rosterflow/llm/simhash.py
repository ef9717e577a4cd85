"""Near-duplicate detection using SimHash and pivot-based filtering.

Hamming distances are computed from each distinct fingerprint to a few dozen pivots. By the triangle
inequality, the largest difference between two fingerprints' pivot distances is a lower bound on
their distance. This bound prunes candidate pairs before the exact distance is checked.

Bucketing avoids a cross join: when split into ``d + m`` bit blocks, two fingerprints within ``d``
bits match on at least ``m`` blocks, so there is one bucket per combination of ``m`` blocks and
their values. Oversized buckets are split into tiles. Tasks emit a spanning forest instead of all
matching pairs, which preserves connectivity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import rebatch_by_key
from rosterflow.llm.corpus import (
    DOCUMENT_KEY,
    ascii_words,
    broadcast_if_small,
    keyed,
    explode_shingles,
    materialize,
    text_or_empty,
)
from rosterflow.operators.components import connected_components

PIVOTS = 24
# Target number of fingerprints per bucket slice. A tile is a pair of slices.
SLICE_SIZE = 1000
# Target bucket size from random collisions alone, used to choose the bucket key length.
RANDOM_BUCKET_SIZE = 8


def simhashes(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` for each document.

    A bit is 1 if it is set in the XXH64 of more than half the word shingles, including duplicates.
    A text shorter than ``shingle_words`` is a single shingle. A text with no words hashes to 0.
    """
    words = keyed(docs, ascii_words().alias("words"))
    hash_col = F.when(F.col("shingle") != "", F.xxhash64("shingle")).otherwise(0)
    shingles = explode_shingles(words, shingle_words).select(
        *DOCUMENT_KEY, hash_col.alias("hash")
    )
    # Pack two 32-bit counters into each sum. This is safe because no text has 2^31 shingles.
    bit_sums = [
        F.expr(f"sum(hash >>> {bit} & {1 << 32 | 1}) AS ones_{bit}")
        for bit in range(32)
    ]
    bit_counts = shingles.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("shingles"), *bit_sums
    )
    bit_exprs = (
        f"if(2 * (ones_{bit % 32} >> {bit & 32} & {2**32 - 1}) > shingles, 1L << {bit}, 0L)"
        for bit in range(64)
    )
    return bit_counts.select(
        *DOCUMENT_KEY, F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate group.

    Groups are connected components, with an edge wherever two fingerprints differ in at most
    ``max_distance`` bits. ``component_id`` is the group's smallest ``doc_id`` (nulls last), and
    ``is_first`` is true for exactly one document with that id. Texts with no words share a group.
    """
    hashes = materialize(simhashes(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    nodes = materialize(
        hashes.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance)
    components = (
        connected_components(edges)
        .toDF("fingerprint", "group")
        .join(nodes, "fingerprint")
    )
    min_keys = materialize(
        components.groupBy("group").agg(F.min("first").alias("first_linked"))
    )
    canonical = nodes.join(
        components.drop("first").join(min_keys, "group"), "fingerprint", "left"
    )
    canonical = canonical.select(
        "fingerprint", F.coalesce("first_linked", "first").alias("first")
    )
    return hashes.join(materialize(canonical), "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row for the first document of each near-duplicate group, preserving all columns."""
    canonical = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    keys = materialize(canonical.select(F.struct(*DOCUMENT_KEY).alias("key")))
    # Match the key types exactly so the join can reuse the shuffle from dropDuplicates.
    key = F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        keys.schema["key"].dataType
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys, "key", "left_semi")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must have one row per distinct ``fingerprint`` and is scanned several times.
    """
    masks = bucket_masks(max_distance, fingerprints.count())
    keys_sql = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = with_pivot_distances(fingerprints).withColumn(
        "bucket", F.expr(f"explode(array({keys_sql}))")
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    oversized_buckets = broadcast_if_small(
        materialize(slice_counts.filter(F.col("slices") > 1))
    )

    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    tile_id = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return (
        bucketed.join(oversized_buckets, "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(tile_id.alias("tile"), "fingerprint", "distances")
        .repartition("tile")
        .sortWithinPartitions("tile", F.col("distances")[0])
        .mapInArrow(
            partial(_find_tile_edges, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def with_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add ``distances``, the Hamming distances to up to ``PIVOTS`` fingerprints sampled by hash."""
    pivot_rows = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(PIVOTS).collect()
    pivots = [row["fingerprint"] for row in pivot_rows] or [0]
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in pivots
    )
    return fingerprints.withColumn("distances", F.expr(f"array({distances_sql})"))


def bucket_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches under some mask."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16 bits")
    key_bits = math.log2(max(n_fingerprints, 1) / RANDOM_BUCKET_SIZE)
    n_shared = next(
        (m for m in range(2, 6) if 64 * m / (m + max_distance) >= key_bits), 6
    )
    n_blocks = n_shared + max_distance
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, n_shared)
    ]


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing rows within each tile at increasing offsets.

    Rows must be sorted by tile, then by distance to the first pivot.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        hashes = batch["fingerprint"].to_numpy()
        distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
        unique_hashes, nodes = np.unique(hashes, return_inverse=True)
        roots = np.arange(len(unique_hashes))
        active_rows = np.arange(len(batch))
        for offset in range(1, len(batch)):
            i = active_rows[active_rows + offset < len(batch)]
            in_range = distances[i + offset, 0] - distances[i, 0] <= max_distance
            active_rows = i = i[(tiles[i] == tiles[i + offset]) & in_range]
            if not len(i):
                break
            i = i[roots[nodes[i]] != roots[nodes[i + offset]]]
            i = i[
                np.abs(distances[i] - distances[i + offset]).max(axis=1) <= max_distance
            ]
            i = i[
                np.bitwise_count((hashes[i] ^ hashes[i + offset]).view(np.uint64))
                <= max_distance
            ]
            _union_trees(roots, nodes[i], nodes[i + offset])
        is_child = roots != np.arange(len(roots))
        yield pa.record_batch(
            [unique_hashes[is_child], unique_hashes[roots[is_child]]], ["a", "b"]
        )


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, with full path compression."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
