"""Tests comparing the generic operators with brute force on skewed and edge-case inputs."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.conditions import MAX_ALTERNATIVES
from rosterflow.operators.bloom import build_bloom_filter, with_membership
from rosterflow.operators.components import connected_components
from rosterflow.operators.edit_join import find_similar_pairs
from rosterflow.operators.frequent import approx_frequent_items
from rosterflow.operators.offset_ranges import with_coverage
from rosterflow.operators.sliced_window import (
    SlicedWindow,
    first_after,
    last_before,
    max_before,
    aggregate_over_key,
    sum_before,
)
from rosterflow.workspace import create_small_table, stage


def count_by_key(df):
    return df.groupBy("key").agg(F.count("*").alias("row_count"))


@pytest.mark.parametrize(
    "slicing", ["none", "given", "fitted", "counted", "miscounted", "many"]
)
def test_sliced_windows_match_unsliced_windows(spark, as_if_large, slicing):
    choice = random.Random(3).choice
    rows = sorted(
        (choice(["hot", f"k{i % 90}"]), i // 50 - 4, i, choice([None] * 6 + [-i, 3]))
        for i in range(400)
    )
    df = create_small_table(
        spark, rows, "key string, time bigint, id bigint, value bigint"
    )
    fit_window = partial(SlicedWindow.fit, df, ["key"], ["time", "id"])
    key_counts = count_by_key(df)
    extra_keys = spark.range(MAX_ALTERNATIVES).selectExpr(
        "string(id) AS key", "999 AS row_count"
    )
    window = {
        "none": lambda: SlicedWindow(["key"], ["time", "id"]),
        "given": lambda: SlicedWindow.in_blocks(["key"], ["time", "id"], F.col("time")),
        "fitted": lambda: SlicedWindow.fit(df, ["key"], ["time", "id"]),
        "counted": lambda: fit_window(key_counts),
        "miscounted": lambda: fit_window(key_counts.withColumn("row_count", F.lit(6))),
        "many": lambda: fit_window(key_counts.union(extra_keys)),
    }[slicing]()
    assert (window.add_slice_no is None) == (slicing == "none")
    value = F.col("value")
    scanned = window.scan(
        df,
        last=last_before(value),
        next=first_after(value),
        peak=max_before(value),
        so_far=sum_before(value),
        least=aggregate_over_key(F.min, value),
    )

    def brute_force(index, row):
        before, after, values = (
            [other[3] for other in frame if other[0] == row[0] and other[3] is not None]
            for frame in (rows[:index], rows[index + 1 :], rows)
        )
        neighbours = (before[-1] if before else None, after[0] if after else None)
        return (
            *row,
            *neighbours,
            max(before, default=None),
            sum(before),
            min(values, default=None),
        )

    assert sorted(scanned.collect()) == [brute_force(*args) for args in enumerate(rows)]


@pytest.mark.parametrize("is_counted", [False, True])
def test_hot_key_with_identical_timestamps_is_split_evenly(spark, is_counted):
    df = spark.range(900_000).selectExpr(
        "IF(id < 300000, 0, id) AS key", "timestamp_micros(0) AS time", "id"
    )
    key_counts = count_by_key(df) if is_counted else None
    sliced = SlicedWindow.fit(df, ["key"], ["time", "id"], key_counts).spread(df)
    assert (
        sliced.groupBy("key", "slice_no").count().agg(F.max("count")).first()[0]
        < 60_000
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    words = ("".join(rng.choices("abé𝒵", k=rng.randrange(8))) for _ in range(330))
    texts = sorted(
        {(rng.choice([1, 1, 2]), rng.choice(["", "ms. "]) + w) for w in words}
    )
    df = stage(create_small_table(spark, texts, "home int, name string"))
    expected = [
        (left_key, left, right, distance)
        for (left_key, left), (right_key, right) in combinations(texts, 2)
        if left_key == right_key
        and (distance := edit_distance(left, right)) <= max_edits
    ]
    assert (
        sorted(find_similar_pairs(df, ["home"], "name", max_edits).collect())
        == expected
    )


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_on_long_chains_and_large_stars(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1500, leaf) for leaf in range(1000, 2000)]
    cycles = [(-1, -2), (-2, -1), (-3, -4), (-4, -5), (-5, -3), (-9, -9)]
    edges = create_small_table(spark, chain + star + cycles, "a int, b int")

    members = {}
    for node, component in connected_components(edges).collect():
        members.setdefault(component, []).append(node)
    expected = [[-5, -4, -3], [-2, -1], list(range(301)), list(range(1000, 2000))]
    assert sorted(map(sorted, members.values())) == expected


def test_coverage_at_block_boundaries_and_bigint_limits(spark):
    offsets = [
        -(2**63),
        -65,
        -1,
        0,
        1,
        63,
        64,
        65,
        1023,
        1024,
        2**32,
        2**50,
        2**63 - 2,
        2**63 - 1,
    ]
    ranges = [
        (0, start, end, hash((start, end)) % 1000)
        for start in offsets
        for end in offsets
    ]
    range_schema = (
        "msg_partition int, from_offset bigint, until_offset bigint, turn int"
    )
    covered = with_coverage(
        create_small_table(
            spark, [(0, n) for n in offsets], "msg_partition int, msg_offset bigint"
        ),
        create_small_table(spark, ranges * 2, range_schema),
        earliest="turn",
    )
    ranks = {
        n: [rank for _, start, end, rank in ranges if start <= n < end] for n in offsets
    }
    expected = [
        (0, n, 2 * len(matches), min(matches, default=None))
        for n, matches in ranks.items()
    ]
    assert sorted(covered.collect()) == expected


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    values = spark.range(100_000).selectExpr(
        "id < 50000 AS is_member", "string(id) AS value"
    )
    bloom_filter = stage(build_bloom_filter(values.filter("is_member"), "value"))
    assert bloom_filter.count() * len(bloom_filter.columns) * 8 <= 3 * 50_000
    membership = with_membership(values, "value", bloom_filter, "maybe")
    hits = dict(membership.groupBy("is_member").agg(F.count_if("maybe")).collect())
    assert hits[True] == 50_000 and hits[False] < 0.005 * 50_000


@pytest.mark.parametrize("order", ["value", "hash(id)"])
def test_frequent_item_counts_are_within_error_bound(spark, order):
    values = spark.range(60_000).selectExpr(
        "id", "string(int(pow(20000, id / 60000))) AS value"
    )
    partitioned = values.repartition(2).sortWithinPartitions(F.expr(order))
    estimates = dict(approx_frequent_items(partitioned, "value", counters=99).collect())
    assert estimates.pop(None) == 60_000 and len(estimates) <= 2 * 99
    for value, occurrences in Counter(row.value for row in values.collect()).items():
        assert occurrences - 600 <= estimates.get(value, 0) <= occurrences
