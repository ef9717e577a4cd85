"""Shared helpers for processing text in size-bounded Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.llm.corpus import text_or_empty

BATCH_BYTES = 2 << 20
# For functions that allocate arrays at least 50 times the size of their input.
SMALL_BATCH_BYTES = 512 << 10
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a batch of values to one array or list per output column.
BatchFunction = Callable[[pa.Array], Sequence]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def with_batch_columns(
    df: DataFrame,
    batch_func: BatchFunction,
    output_ddl: str,
    input_col: Column | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``batch_func`` to ``input_col`` or the text."""
    limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_oversized_batches(batches, batch_bytes):
            results = zip(batch_func(batch), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = compute_columns(valid_utf8_text() if input_col is None else input_col)
    return df.withColumns({name: result[name] for name in schema.names})


def split_oversized_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], batch_bytes: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Recursively halve batches larger than 1.5 times ``batch_bytes`` and drop empty ones."""

    def split_batch(batch: Batch) -> Iterator[Batch]:
        if len(batch) > 1 and batch.nbytes > 1.5 * batch_bytes:
            yield from split_batch(batch[: len(batch) // 2])
            yield from split_batch(batch[len(batch) // 2 :])
        elif len(batch):
            yield batch

    _release_unused_memory()
    for batch in batches:
        yield from split_batch(batch)
    _release_unused_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that consecutive rows with the same ``key`` share a batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        previous_key = pending[-1][key][-1].as_py() if pending else keys[0]
        group_starts = np.flatnonzero(keys != np.append(previous_key, keys[:-1]))
        if len(group_starts):
            yield pa.concat_batches([*pending, batch[: group_starts[-1]]])
            pending, batch = [], batch[group_starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array, with newlines around each text, and the texts' start offsets."""
    joined = "\n".join(["", *texts, ""]).encode("utf-32-le")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return np.frombuffer(joined, "<u4"), np.cumsum(sizes) - sizes + 1


def lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if missing. ``words`` must be distinct."""
    # Hashing the small word list and scanning the large vocabulary is far cheaper than the reverse.
    word_indices = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    matched = np.flatnonzero(word_indices >= 0)
    vocab_indices = np.full(len(words), -1)
    vocab_indices[word_indices[matched]] = matched
    return vocab_indices


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def split_at(values: Sequence, offsets: np.ndarray) -> list:
    """Split ``values`` into slices between consecutive ``offsets``."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
