"""Connected components by iterative graph contraction.

In each iteration, every task finds the components within its own chunks of edges. Each node is then
merged into the lowest-ranked node it is connected to in any chunk, ranked by a newly seeded hash.
Even if no two edges in a chunk share a node, this shrinks the graph by a constant factor on
average, so a long chain takes a logarithmic number of iterations, each on less data than the last.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.workspace import stage, staging_area

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``edges`` (``a``, ``b``).

    A component is labelled by one of its nodes. Nodes with no edge to another node are omitted.
    """
    with staging_area(edges.sparkSession) as stage_step:
        label_mappings: list[DataFrame] = []
        edges = stage_step(_deduplicate_edges(edges))
        while not edges.isEmpty():
            label_mappings.append(
                stage_step(_local_component_labels(edges, seed=len(label_mappings)))
            )
            for endpoint in ("a", "b"):
                edges = _relabel_nodes(edges, endpoint, label_mappings[-1])
            edges = stage_step(_deduplicate_edges(edges))

        labels = (
            label_mappings.pop() if label_mappings else edges.toDF("node", "component")
        )
        for mapping in reversed(label_mappings):
            labels = _relabel_nodes(mapping, "component", labels)
        return stage(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _local_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node it is connected to within any single chunk."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CHUNK)):
            a, b, rank_a, rank_b = chunk.columns
            endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
            nodes = endpoints.dictionary
            edge_index = endpoints.indices.to_numpy().reshape(2, -1)
            ranks = np.empty(len(nodes), dtype=np.int64)
            ranks[edge_index] = rank_a.to_numpy(), rank_b.to_numpy()

            rank_order = np.argsort(ranks)
            edge_index = np.argsort(rank_order)[edge_index]
            parent = np.arange(len(nodes))
            while ((roots := parent[edge_index])[0] != roots[1]).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            leaders = rank_order[parent]
            columns = [
                nodes.take(rank_order),
                pa.array(ranks[leaders]),
                nodes.take(leaders),
            ]
            yield pa.record_batch(columns, names=["node", "rank", "leader"])

    node_type = edges.schema["a"].dataType.simpleString()
    rank_cols = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
        for endpoint in ("a", "b")
    )
    return (
        edges.select("a", "b", *rank_cols)
        .mapInArrow(label_chunks, f"node {node_type}, rank bigint, leader {node_type}")
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    labelled = df.join(labels.toDF(column, "label"), column, "left")
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)
