"""Shared classifier training utilities: label joins, bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import valid_utf8_text
from rosterflow.llm.corpus import broadcast_if_small, materialize

# A smooth objective function: maps a parameter vector to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``text`` and ``label`` for labelled documents, using the max label per ``doc_id``."""
    doc_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    joined = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    return joined.select(valid_utf8_text(), "label")


def bounded_sample(labelled: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample distinct texts in hash order, up to ``max_texts`` and ``max_bytes``.

    Duplicate texts keep their maximum label, and the sample is independent of partitioning. Texts
    larger than a quarter of ``max_bytes`` are excluded.
    """
    ranked = labelled.withColumns(
        {"rank": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    ranked = ranked.filter(F.col("size") <= max_bytes // 4)
    candidates = (
        ranked.select("rank", "size")
        .distinct()
        .orderBy("rank")
        .limit(max_texts)
        .collect()
    )
    sample_size = sum(
        total <= max_bytes for total in accumulate(row["size"] for row in candidates)
    )
    sampled = ranked.filter(
        F.col("rank") <= candidates[sample_size - 1]["rank"]
        if sample_size
        else F.lit(False)
    )
    return sampled.groupBy("rank", "text").agg(F.max("label").alias("label"))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_lists(
        cls, columns: pa.ListArray, values: pa.ListArray, num_columns: int
    ) -> "SparseMatrix":
        """Build a matrix from per-row column indices and values. Inverse of :meth:`to_lists`."""
        rows = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
        entries = (list_array.flatten().to_numpy() for list_array in (columns, values))
        return cls(rows, *entries, (len(columns), num_columns))

    def to_lists(self) -> list[pa.ListArray]:
        """Return the per-row column indices and values as Arrow list arrays."""
        order = np.argsort(self.rows, kind="stable")
        offsets = np.searchsorted(self.rows[order], np.arange(self.shape[0] + 1))
        entries = self.columns.astype(np.int32), self.values.astype(np.float32)
        return [pa.ListArray.from_arrays(offsets, values[order]) for values in entries]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one value per row of the original matrix."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def collect_features(
    sample: DataFrame, num_features: int
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and labels from a :func:`bounded_sample` with ``columns`` and ``values``."""
    table = (
        sample.select("rank", "columns", "values", "label").toArrow().sort_by("rank")
    )
    _, columns, values, labels = (column.combine_chunks() for column in table.columns)
    return SparseMatrix.from_lists(columns, values, num_features), labels.to_numpy()


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimize(objective: Objective, x0: np.ndarray, max_steps: int) -> np.ndarray:
    """Run L-BFGS with a backtracking line search from ``x0`` and return the final iterate."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        if _dot(gradient, gradient) < 1e-10:
            break
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * _dot(gradient, step):
            step = step / 2
            if _dot(step, step) < 1e-20:
                return x
        if _dot(step, grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        x, (loss, gradient) = x + step, trial
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Unlike BLAS, einsum sums in the same order regardless of the thread count.
    return float(np.einsum("i,i", a, b))
