"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rosterflow.llm.reports import near_duplicate_classes
from rosterflow.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpora import frame, sort_rows, split_words, generate_text, read_rows


def simhash(text):
    words = split_words(text)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    ones = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(hashes))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def find_near_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_fingerprints_and_clusters_match_brute_force(spark, corpus):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in set(read_rows(corpus))]
    values = [fp for _, fp in fingerprints]
    components = reference_components(values, find_near_pairs(values, 4))

    def min_doc_id(component):
        return min(
            (n for n, fp in fingerprints if fp in component and n is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", min_doc_id(components[fp]))
        for doc_id, fp in fingerprints
    ]
    assert sort_rows(near_duplicate_classes(spark, corpus).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("max_distance", "slice_size"), [(4, 1000), (4, 20), (6, 50)])
def test_spanning_edges_preserve_components_on_skewed_data(
    spark, max_distance, slice_size
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(1200)
    )
    noisy = {
        rng.choice([centres[0], rng.choice(centres)]) ^ flip_mask
        for flip_mask in flip_masks
    }
    fingerprints = [value - 2**63 for value in noisy]
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_spanning_edges(df, max_distance, slice_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_bucket_masks_scale_with_corpus_size_and_cover_all_near_pairs(fingerprints):
    masks = bucket_masks(4, fingerprints)
    rng = random.Random(0)
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) <= 16
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 2000)
    duplicates = [(n, text) for n in range(10, 200)] + [
        (7, f"{text.capitalize()} more")
    ] * 2
    others = [
        (1, None),
        (2, ""),
        (3, generate_text(2, 50)),
        (3, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    deduplicated = drop_near_duplicates(
        frame(spark, [*duplicates, (None, text), *others])
    )
    assert sort_rows(deduplicated.collect()) == sort_rows(
        [duplicates[-1], others[0], *others[2:]]
    )
