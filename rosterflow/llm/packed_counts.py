"""Store sparse counts in DataFrames, with many cells compressed into each row.

There are nearly as many word-pair counts as tokens, so with one row per count the row overhead
would far exceed the cost of summing them.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_COUNTS = "block bigint, cells binary, counts binary"
MERGE_CELLS = 1 << 20

# Unique cell indices in ascending order, and the count for each.
Counts = tuple[np.ndarray, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    byte_width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    header = len(values).to_bytes(7) + byte_width.to_bytes(1)
    return header + pa.compress(
        np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`."""
    num_values = int.from_bytes(packed[:7])
    byte_width = packed[7]
    planes = np.frombuffer(
        pa.decompress(packed[8:], num_values * byte_width, "zstd", asbytes=True),
        np.uint8,
    )
    values = np.zeros((num_values, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(byte_width, num_values)):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_row(block: int, cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Build one ``PACKED_COUNTS`` row. ``cells`` must be sorted ascending for delta encoding."""
    columns = [[block], [pack(np.diff(cells, prepend=0))], [pack(counts)]]
    return pa.record_batch(columns, ["block", "cells", "counts"])


def pack_rows_by_block(
    blocks: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> list[pa.RecordBatch]:
    """Build one packed row per distinct block. ``cells`` must be sorted ascending."""
    if not len(cells):
        return []
    order = np.argsort(blocks.astype(np.min_scalar_type(blocks.max())), kind="stable")
    blocks, cells, counts = blocks[order], cells[order], counts[order]
    block_starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    deltas = np.diff(cells, prepend=0)
    deltas[block_starts] = cells[block_starts]
    bounds = list(pairwise([*block_starts.tolist(), len(cells)]))
    packed = (
        [pack(values[start:end]) for start, end in bounds]
        for values in (deltas, counts)
    )
    return [
        pa.record_batch(
            [blocks[block_starts].tolist(), *packed], ["block", "cells", "counts"]
        )
    ]


def unpack_row(row: dict) -> Counts:
    """Decode a ``PACKED_COUNTS`` row into cells and counts."""
    return np.cumsum(unpack(row["cells"])), unpack(row["counts"])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of Arrow record batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def sum_by_block(partial_counts: DataFrame) -> DataFrame:
    """Sum ``PACKED_COUNTS`` rows by cell, returning one row per block."""
    sorted_counts = partial_counts.repartition("block").sortWithinPartitions("block")
    return sorted_counts.mapInArrow(_sum_blocks, PACKED_COUNTS)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, rows in groupby(iter_rows(batches), itemgetter("block")):
        partials, num_pending = [], 0
        for cells, counts in map(unpack_row, rows):
            partials.append((cells, counts))
            num_pending += len(cells)
            if num_pending > max(MERGE_CELLS, len(partials[0][0])):
                partials = [_merge_counts(partials)]
                num_pending = 0
        yield pack_row(block, *_merge_counts(partials))


def _merge_counts(partials: list[Counts]) -> Counts:
    cells, counts = map(np.concatenate, zip(*partials, strict=True))
    order = np.argsort(cells)
    cells = cells[order]
    run_starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[run_starts], np.add.reduceat(counts[order], run_starts)
