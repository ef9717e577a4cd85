"""Approximate frequent items (heavy hitters) in a single pass with bounded memory.

Each task keeps a Misra-Gries summary of its rows, and only the summaries are shuffled. The merged
result has the same error bound as a single summary of all rows (Agarwal et al., "Mergeable
summaries", 2012), so the bound holds for any ordering and partitioning of the input.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_frequent_items(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Estimate the frequency of each string in ``column``, as ``value`` and ``occurrences``.

    Given N non-null values, an estimate undercounts by at most N / (counters + 1) and never
    overcounts; rarer values may be omitted. An extra row with a null value holds the exact N.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = pa.array([], pa.string())
        counts = np.empty(0, dtype=np.int64)
        total = 0
        for batch in batches:
            batch_values = batch[column].drop_null().cast(pa.string())
            total += len(batch_values)
            # Put the tracked values first so that their dictionary indices stay the same.
            encoded = pa.concat_arrays([values, batch_values]).dictionary_encode()
            values, prev_counts = encoded.dictionary, counts
            counts = np.bincount(
                encoded.indices[len(prev_counts) :].to_numpy(), minlength=len(values)
            )
            counts[: len(prev_counts)] += prev_counts
            if len(values) > counters:
                counts -= np.partition(counts, -counters - 1)[-counters - 1]
                values = values.filter(counts > 0)
                counts = counts[counts > 0]
        summary = {
            "value": [None, *values.to_pylist()],
            "occurrences": [total, *counts.tolist()],
        }
        yield pa.record_batch(
            summary, pa.schema({"value": pa.string(), "occurrences": pa.int64()})
        )

    summaries = df.select(column).mapInArrow(
        summarise_partition, "value string, occurrences bigint"
    )
    return summaries.groupBy("value").agg(F.sum("occurrences").alias("occurrences"))
