"""Distributed exchange clustering for any number of units, with bigram counts kept in Spark.

Each bigram is stored under both of its units, so a block holds all neighbours of the units it owns
and a task can choose their moves from the class matrix. The first ``shared`` units are hot keys
with too many neighbours for one task, so their bigrams are spread across all blocks and aggregated
by class. A pass never shuffles the table. Instead it broadcasts the class assignments, which take
one byte per unit for up to 256 classes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.exchange import find_best_classes, log_likelihood
from rosterflow.llm.packed_counts import (
    PACKED_COUNTS,
    pack_row,
    pack_rows_by_block,
    iter_rows,
    sum_by_block,
    unpack_row,
)

# A cell is a bit-packed key: unit id, direction bit (set if the neighbour precedes), neighbour id.
UNIT_BITS = 31
UNITS_PER_CHUNK = 8192
COUNT_BLOCKS = 16


@dataclass(frozen=True)
class BigramLayout:
    """Partitioning of bigrams into ``blocks``, and the per-task computations over them."""

    blocks: int
    shared: int
    n_classes: int

    @property
    def width(self) -> int:
        """Counts per unit: one per following class, one per preceding class, one for self-loops."""
        return 2 * self.n_classes + 1

    def count(self, units: np.ndarray) -> list[pa.RecordBatch]:
        """Count bigrams in the circular sequence ``units``, as packed rows for ``sum_by_block``."""
        previous = np.roll(units, 1)
        sides = (
            2 * previous << UNIT_BITS | units,
            (2 * units + 1) << UNIT_BITS | previous,
        )
        cells, counts = np.unique(np.concatenate(sides), return_counts=True)
        owners, _, neighbours = _decode_cells(cells)
        block_ids = np.where(owners < self.shared, neighbours, owners) % self.blocks
        return pack_rows_by_block(block_ids, cells, counts)

    def tally(
        self, batches: Iterator[pa.RecordBatch], classes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's partial counts for the class matrix, followed by the shared units."""
        pairs = np.zeros((2, self.n_classes**2))
        hot_counts = np.zeros(self.shared * self.width)
        for cells, counts in map(unpack_row, iter_rows(batches)):
            owners, sides, neighbours = _decode_cells(cells)
            rows = sides * self.n_classes + classes[owners]
            indices = rows * self.n_classes + classes[neighbours]
            pairs += np.bincount(indices, counts, pairs.size).reshape(pairs.shape)
            end = np.searchsorted(owners, self.shared)
            columns, weights = self._columns(cells[:end], counts[:end], classes)
            hot_counts += np.bincount(
                owners[:end] * self.width + columns, weights, len(hot_counts)
            )
        totals = np.append(pairs[0], hot_counts)
        cells = np.flatnonzero(totals)
        yield from pack_rows_by_block(cells % COUNT_BLOCKS, cells, totals[cells])

    def moves(
        self, batches: Iterator[pa.RecordBatch], classes: np.ndarray, pairs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the units in a task's blocks that fit another class better, with that class."""
        for cells, counts in map(unpack_row, iter_rows(batches)):
            owners = cells >> UNIT_BITS + 1
            starts = np.flatnonzero(
                (np.diff(owners, prepend=-1) > 0) & (owners >= self.shared)
            )
            offsets = np.append(starts, len(cells))
            for chunk_start in range(0, len(starts), UNITS_PER_CHUNK):
                bounds = offsets[chunk_start : chunk_start + UNITS_PER_CHUNK + 1]
                units = owners[bounds[:-1]]
                span = slice(bounds[0], bounds[-1])
                columns, weights = self._columns(cells[span], counts[span], classes)
                indices = (
                    np.repeat(np.arange(len(units)) * self.width, np.diff(bounds))
                    + columns
                )
                unit_counts = np.bincount(indices, weights, len(units) * self.width)
                best = find_best_classes(
                    unit_counts.reshape(-1, self.width), classes[units], pairs
                )
                if (move_mask := best != classes[units]).any():
                    yield pack_row(0, units[move_mask], best[move_mask])

    def _columns(
        self, cells: np.ndarray, counts: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map cells to count columns and weights, halving self-loops as they are stored twice."""
        owners, sides, neighbours = _decode_cells(cells)
        columns = sides * self.n_classes + classes[neighbours]
        weights = counts.astype(float)
        self_loops = np.flatnonzero(owners == neighbours)
        columns[self_loops] = self.width - 1
        weights[self_loops] /= 2
        return columns, weights


def exchange_classes_distributed(
    bigrams: DataFrame, layout: BigramLayout, classes: np.ndarray, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``classes`` and return the new assignments with the class bigram counts.

    Each sweep finds the best class for every unit while holding the others fixed. Simultaneous
    moves can cancel out, so they are randomly halved until the recomputed likelihood improves. The
    likelihood therefore never decreases.
    """
    if len(classes) > 1 << UNIT_BITS:
        raise ValueError(
            f"The numbers of {len(classes)} units do not fit in {UNIT_BITS} bits"
        )

    def run_pass(
        task: Callable, labels: np.ndarray, out: np.ndarray, aggregate: bool
    ) -> np.ndarray:
        labels_bc = bigrams.sparkSession.sparkContext.broadcast(labels)
        try:
            df = bigrams.mapInArrow(
                lambda batches: task(batches, labels_bc.value), PACKED_COUNTS
            )
            return fill_from_packed_counts(out, sum_by_block(df) if aggregate else df)
        finally:
            labels_bc.destroy()

    def compute_counts(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = layout.n_classes**2
        zeros = np.zeros(size + layout.shared * layout.width)
        totals = run_pass(layout.tally, labels, zeros, aggregate=True)
        return totals[:size].reshape(-1, layout.n_classes), totals[size:].reshape(
            -1, layout.width
        )

    rng = np.random.default_rng(0)
    pairs, hot_counts = compute_counts(classes)
    for _ in range(max_sweeps):
        best = run_pass(
            partial(layout.moves, pairs=pairs), classes, classes.copy(), aggregate=False
        )
        best[: layout.shared] = find_best_classes(
            hot_counts, classes[: layout.shared], pairs
        )
        move_mask = best != classes
        if not move_mask.any():
            break
        while move_mask.any():
            candidate_classes = np.where(move_mask, best, classes)
            candidate_counts = compute_counts(candidate_classes)
            if log_likelihood(candidate_counts[0]) > log_likelihood(pairs):
                classes, (pairs, hot_counts) = candidate_classes, candidate_counts
                break
            move_mask &= rng.integers(2, size=len(move_mask), dtype=bool)
    return classes, pairs


def fill_from_packed_counts(out: np.ndarray, packed_df: DataFrame) -> np.ndarray:
    """Collect ``PACKED_COUNTS`` rows and write their values into ``out`` at their cell indices."""
    for cells, values in map(unpack_row, packed_df.collect()):
        out[cells] = values
    return out


def _decode_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return cells >> UNIT_BITS + 1, cells >> UNIT_BITS & 1, cells & (1 << UNIT_BITS) - 1
