"""Exchange clustering of a small bigram count matrix, and vectorized search for the best moves.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

import numpy as np

# Smaller log-likelihood gains are treated as ties, to allow for rounding error.
MIN_GAIN = 1e-6


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each unit. ``bigrams[a, b]`` counts how often unit ``b`` follows ``a``.

    Each sweep visits the units in descending frequency order and moves each to the class that
    maximizes the text's likelihood under the class bigram model, so the likelihood never decreases.
    """
    totals = bigrams.sum(axis=1)
    frequency_order = np.argsort(-totals, kind="stable")
    classes = np.argsort(frequency_order) % n_classes
    pairs = class_bigrams(bigrams, classes, n_classes)
    class_totals = pairs.sum(axis=1)
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for unit in frequency_order[: np.count_nonzero(totals)]:
            old_class = classes[unit]
            self_loops = bigrams[unit, unit]
            following = np.bincount(classes, bigrams[unit], n_classes)
            preceding = np.bincount(classes, bigrams[:, unit], n_classes)
            following[old_class] -= self_loops
            preceding[old_class] -= self_loops

            _add_unit(pairs, old_class, -following, -preceding, -self_loops)
            class_totals[old_class] -= totals[unit]
            gains = _pair_gains(pairs, following, preceding, self_loops)
            gains -= 2 * (
                _n_log_n(class_totals + totals[unit]) - _n_log_n(class_totals)
            )
            classes[unit] = new_class = gains.argmax()
            _add_unit(pairs, new_class, following, preceding, self_loops)
            class_totals[new_class] += totals[unit]
        if (classes == prev_classes).all():
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    pairs = np.zeros((n_classes, n_classes))
    for unit_class, following in zip(classes, bigrams, strict=True):
        pairs[unit_class] += np.bincount(classes, following, n_classes)
    return pairs


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent part of a text's log likelihood from class bigram counts."""
    return _n_log_n(pairs).sum() - 2 * _n_log_n(pairs.sum(axis=1)).sum()


def find_best_classes(
    neighbours: np.ndarray, old_classes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return each unit's maximum-likelihood class, assuming no other unit moves.

    Each row of ``neighbours`` holds a unit's successor counts by class, its predecessor counts by
    class (both excluding the unit itself), and finally its self-loop count. ``pairs`` holds the
    class bigram counts of the whole text.
    """
    n_classes = len(pairs)
    following, preceding, self_loops = np.split(neighbours, [n_classes, -1], axis=1)
    old_index = np.arange(len(old_classes)), old_classes
    class_totals = pairs.sum(axis=1)
    totals = following.sum(axis=1) + self_loops[:, 0]
    diagonal_deltas = following + preceding + self_loops
    unique_totals, inverse = np.unique(totals, return_inverse=True)
    gains = _n_log_n_delta(pairs.diagonal(), diagonal_deltas)
    gains -= (2 * _n_log_n_delta(class_totals, unique_totals[:, None]))[inverse]
    baseline_gains = 2 * _n_log_n_delta(
        class_totals[old_classes], -totals
    ) - _n_log_n_delta(pairs.diagonal()[old_classes], -diagonal_deltas[old_index])

    units, columns = np.divmod(np.flatnonzero(neighbours[:, :-1] > 0), 2 * n_classes)
    counts = neighbours[units, columns]
    cells = np.vstack([pairs.T, pairs])
    directions, neighbour_classes = np.divmod(columns, n_classes)
    is_same_class = neighbour_classes == old_classes[units]
    np.subtract.at(
        baseline_gains,
        units,
        _n_log_n_delta(cells[columns, old_classes[units]], -counts) * ~is_same_class,
    )

    # Equal counts in a column have equal gains, so compute each once. Counts within a unit's own
    # class cannot be deduplicated: removing the unit also removes its opposite-direction counts.
    keys = np.where(
        is_same_class, -1 - np.arange(len(units)), counts * len(cells) + columns
    )
    unique_keys, rows = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.intp)
    unique_indices[rows] = np.arange(len(rows))
    opposite_counts = neighbours[:, :-1].reshape(-1, 2, n_classes)[
        units[unique_indices], 1 - directions[unique_indices]
    ]
    remaining_counts = (
        cells[columns[unique_indices]]
        - opposite_counts * is_same_class[unique_indices, None]
    )
    partial_gains = _n_log_n_delta(remaining_counts, counts[unique_indices, None])
    partial_gains[np.arange(len(unique_indices)), neighbour_classes[unique_indices]] = 0
    _add_rows(gains, units, partial_gains, rows)
    gains[old_index] = baseline_gains + MIN_GAIN
    return gains.argmax(axis=1)


def _add_rows(
    sums: np.ndarray, group_ids: np.ndarray, table: np.ndarray, rows: np.ndarray
) -> None:
    """Scatter-add ``table[rows]`` into ``sums[group_ids]``, one row per group at a time.

    ``group_ids`` must be sorted in ascending order.
    """
    lengths = np.bincount(group_ids, minlength=len(sums))
    length_order = np.argsort(-lengths)
    sorted_sums = sums[length_order]
    starts = (np.cumsum(lengths) - lengths)[length_order]
    for step in range(lengths.max(initial=0)):
        n_active = np.count_nonzero(lengths > step)
        sorted_sums[:n_active] += table.take(rows[starts[:n_active] + step], axis=0)
    sums[length_order] = sorted_sums


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    delta = _n_log_n(counts + increments)
    delta -= _n_log_n(counts)
    return delta


def _add_unit(
    pairs: np.ndarray,
    target: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> None:
    pairs[target] += following
    pairs[:, target] += preceding
    pairs[target, target] += self_loops


def _pair_gains(
    pairs: np.ndarray, following: np.ndarray, preceding: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the increase in sum(n log n) over ``pairs`` from adding the unit to each class."""
    baseline = _n_log_n(pairs)
    row_gains = _n_log_n(pairs + following) - baseline
    column_gains = _n_log_n(pairs + preceding[:, None]) - baseline
    off_diagonal = (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        - row_gains.diagonal()
        - column_gains.diagonal()
    )
    return (
        off_diagonal
        + _n_log_n(pairs.diagonal() + following + preceding + self_loops)
        - baseline.diagonal()
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(logs, out=logs), out=logs)
