"""A class-based bigram language model, following Brown et al. (1992).

    P(word | previous word) = P(its class | previous class) * P(word | its class)

Every token in the corpus is counted, and every word keeps its own count. Exchange clustering moves
*units* between classes. Each word seen more than once is its own unit, with no vocabulary limit.
Words seen once are bucketed into units by suffix, which also determines the class of unseen words.

The sweeps run over a table of all bigrams and are initialized from a fast clustering of the
frequent words and suffix buckets. The vocabulary remains a DataFrame with each word's count and
class. The most common words are broadcast, which removes the hot keys from the joins that look up
the rest.

Texts are split on ASCII whitespace with only A-Z lowercased, and each text gets one end token.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.batches import (
    with_batch_columns,
    split_oversized_batches,
    limit_batch_bytes,
    sizes_to_offsets,
    lookup_indices,
    split_at,
    valid_utf8_text,
)
from rosterflow.llm.bigram_table import (
    BigramLayout,
    exchange_classes_distributed,
    fill_from_packed_counts,
)
from rosterflow.llm.corpus import (
    DOCUMENT_KEY,
    SHUFFLE_CLEANUP_CONFIG,
    join_by_document,
    keyed,
    most_frequent_words,
    materialize,
)
from rosterflow.llm.exchange import exchange_classes
from rosterflow.llm.packed_counts import (
    PACKED_COUNTS,
    pack,
    pack_row,
    iter_rows,
    sum_by_block,
    unpack,
)
from rosterflow.settings import session_settings
from rosterflow.workspace import staging_area

# Pseudocount for additive smoothing. Each class also reserves this much for unseen words.
SMOOTHING = 0.1
ENDING_BYTES = 3
# Number of tokens per block of the bigram table.
BLOCK_TOKENS = 400_000
# Number of blocks for aggregating the initial clustering's matrix. A prime spreads cells evenly.
MATRIX_BLOCKS = 61


@dataclass(frozen=True)
class UnitIndex:
    """Assigns ids to the ``frequent`` words, then to ``endings`` suffix buckets for other words.

    These are the units of the initial clustering. Afterwards, repeated words get their own units.
    """

    frequent: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id for each of the distinct ``words``."""
        suffixes = pc.binary_slice(
            pc.ascii_lpad(words, ENDING_BYTES).cast(pa.binary()), -ENDING_BYTES
        )
        suffix_bytes = np.frombuffer(
            suffixes.buffers()[2], np.uint8, len(words) * ENDING_BYTES
        )
        suffix_keys = suffix_bytes.reshape(-1, ENDING_BYTES) @ (
            1 << 8 * np.arange(ENDING_BYTES)
        )
        suffix_units = (
            len(self.frequent) + (suffix_keys * 0x9E3779B1 >> 16) % self.endings
        )
        indices = lookup_indices(words, self.frequent)
        return np.where(indices >= 0, indices, suffix_units)

    def of_rare(self, words: pa.Array, is_rare: np.ndarray) -> np.ndarray:
        """Return the unit ids of the ``words`` selected by ``is_rare``, which may select none."""
        return (
            self.of(words.filter(is_rare)) if is_rare.any() else np.zeros(0, np.int64)
        )


@dataclass(frozen=True)
class ClassTables:
    """The model's lookup tables, sent to every task. Their size does not grow with the corpus."""

    units: UnitIndex
    classes: np.ndarray
    common_words: pa.Array
    common_counts: np.ndarray
    common_classes: np.ndarray

    def score(self, texts: pa.Array) -> list:
        """Return each text's token count, classes, common-word score and rare words to look up.

        Until it is looked up, a rare word has the class it would get as an unseen word.
        """
        words, tokens, offsets = _tokenize(texts)
        indices = lookup_indices(words, self.common_words)
        classes = np.empty(len(words), self.classes.dtype)
        classes[indices < 0] = self.classes[self.units.of_rare(words, indices < 0)]
        classes[indices >= 0] = self.common_classes[indices[indices >= 0]]
        log_counts = np.zeros(len(words))
        log_counts[indices >= 0] = np.log10(
            self.common_counts[indices[indices >= 0]] + SMOOTHING
        )
        rare_indices = np.flatnonzero(indices[tokens] < 0)
        positions = (
            rare_indices - offsets[np.searchsorted(offsets, rare_indices, "right") - 1]
        )
        rare_entries = pa.StructArray.from_arrays(
            [positions, words.take(tokens[rare_indices])], ["place", "word"]
        )
        return [
            np.diff(offsets),
            [sequence.tobytes() for sequence in split_at(classes[tokens], offsets)],
            np.add.reduceat(log_counts[tokens], offsets[:-1]),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), rare_entries
            ),
        ]


@dataclass(frozen=True)
class ClassTransitions:
    """Holds log10(transition probability / total count of the next class) for each class pair."""

    log_steps: np.ndarray
    class_type: np.dtype

    def score(self, texts: pa.StructArray) -> list:
        """Sum the transition scores of each text's ``classes``, applying ``found`` as overrides."""
        sequences, overrides = texts.flatten()
        offsets = (
            sizes_to_offsets(pc.binary_length(sequences)) // self.class_type.itemsize
        )
        classes = np.frombuffer(
            bytearray().join(sequences.to_pylist()), self.class_type
        )
        positions, rare_classes = np.divmod(
            overrides.flatten().to_numpy(), len(self.log_steps)
        )
        starts = np.repeat(
            offsets[:-1], overrides.value_lengths().fill_null(0).to_numpy()
        )
        classes[starts + positions] = rare_classes
        return [
            np.add.reduceat(self.log_steps[np.roll(classes, 1), classes], offsets[:-1])
        ]


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` has the columns ``word``, ``count`` and ``class``. The end token is ``""``.
    """

    vocabulary: DataFrame
    tables: ClassTables
    steps: ClassTransitions
    train_tokens: int
    distinct_tokens: int


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    frequent_words: int = 2000,
    n_suffix_buckets: int = 1000,
    max_sweeps: int = 8,
    broadcast_words: int = 500_000,
) -> ClassModel:
    """Train on every row of ``docs``, including duplicates. Empty input gives a uniform model.

    ``frequent_words`` controls the initial clustering and does not limit which words can move.
    ``broadcast_words`` controls how words are looked up and does not affect scores.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    texts = docs.select(valid_utf8_text())
    with session_settings(spark, SHUFFLE_CLEANUP_CONFIG), staging_area(
        spark
    ) as stage_step:
        counts_df = texts.mapInArrow(_count_words, "word string, count bigint")
        counts_df = stage_step(
            counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        frequent = (
            most_frequent_words(counts_df, frequent_words).toArrow().sort_by("word")
        )
        units = UnitIndex(frequent["word"].combine_chunks(), n_suffix_buckets)
        n_tokens = counts_df.agg(F.sum("count")).first()[0] or 0
        layout = BigramLayout(n_tokens // BLOCK_TOKENS + 1, len(units), n_classes)
        word_units_df = stage_step(_assign_unit_ids(counts_df, units, layout.blocks))
        with staging_area(spark) as stage_temp:
            encoded_df, initial_units, final_units = _encode_texts(
                texts, word_units_df, units, broadcast_words
            )
            encoded_df = stage_temp(encoded_df)
            initial_classes = _fit_initial_classes(
                encoded_df, initial_units, layout, max_sweeps
            )
            bigrams = stage_step(
                _count_bigrams(encoded_df, final_units, word_units_df, layout)
            )
        classes = _inherit_classes(word_units_df, initial_classes)
        classes, pairs = exchange_classes_distributed(
            bigrams, layout, classes, max_sweeps
        )
        vocabulary = _assign_word_classes(word_units_df, classes)

    words_per_class = np.zeros(n_classes, np.int64)
    for word_class, n_words in vocabulary.groupBy("class").count().collect():
        words_per_class[word_class] = n_words
    transition_probs = (pairs + SMOOTHING) / (pairs + SMOOTHING).sum(
        axis=1, keepdims=True
    )
    class_totals = pairs.sum(axis=0) + SMOOTHING * (words_per_class + 1)
    transitions = ClassTransitions(
        np.log10(transition_probs / class_totals), classes.dtype
    )
    common = most_frequent_words(vocabulary, broadcast_words).toArrow()
    tables = ClassTables(
        units,
        classes[: len(units)].copy(),
        common["word"].combine_chunks(),
        common["count"].to_numpy(),
        common["class"].to_numpy().astype(classes.dtype),
    )
    return ClassModel(
        vocabulary, tables, transitions, n_tokens, int(words_per_class.sum())
    )


def word_classes(model: ClassModel) -> DataFrame:
    """Return the model's vocabulary with the ``class`` of each word."""
    return model.vocabulary


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id`` and these columns:

    - ``n_tokens`` and ``n_known``: the total number of tokens and the number seen in training.
      An empty text has one token.
    - ``score`` and ``perplexity``: the text's log10 probability and its per-token perplexity.
    - ``unigram_score``: the log10 probability under the smoothed word counts alone, as a baseline.
    """
    partial_df = with_batch_columns(
        keyed(docs, "text"),
        model.tables.score,
        "n_tokens bigint, classes binary, of_common double,"
        " rare array<struct<place: bigint, word: string>>",
    )
    partial_df = materialize(partial_df.drop("text"))
    rare_df = partial_df.select(*DOCUMENT_KEY, F.inline("rare"))
    position_and_class = F.col("place") * len(model.steps.log_steps) + F.col("class")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    rare_stats = rare_df.join(model.vocabulary, "word", "left").groupBy(*DOCUMENT_KEY)
    rare_stats = rare_stats.agg(
        F.count("*").alias("looked_up"),
        F.count_if(F.isnull("count")).alias("unknown"),
        # Decimal sums are order-independent, so identical texts get identical scores.
        F.sum(log_count.cast("decimal(14, 12)")).cast("double").alias("of_rare"),
        F.collect_set(F.when(F.col("count") > 1, position_and_class)).alias("found"),
    )
    joined_df = join_by_document(
        partial_df.withColumn("rare", F.size("rare")), materialize(rare_stats)
    )
    joined_df = with_batch_columns(
        joined_df, model.steps.score, "of_classes double", F.struct("classes", "found")
    )

    n_copies = F.col("looked_up") / F.col("rare")
    word_score = F.col("of_common") + F.coalesce(
        F.col("of_rare") / n_copies, F.lit(0.0)
    )
    n_unknown = F.coalesce((F.col("unknown") / n_copies).cast("long"), F.lit(0))
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    score = F.col("of_classes") + word_score
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        (word_score - F.col("n_tokens") * log_total).alias("unigram_score"),
    )


def _encode_texts(
    texts: DataFrame, word_units_df: DataFrame, units: UnitIndex, broadcast_words: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return integer-encoded text batches and the initial and final unit id for each code.

    Each common word has its own code. Other words are listed in ``rare`` and use their initial
    unit id as their code.
    """
    common = (
        most_frequent_words(word_units_df, broadcast_words)
        .select("word", "first_unit", "unit")
        .toArrow()
    )
    common_words = common["word"].combine_chunks()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_oversized_batches(batches):
            words, tokens, _ = _tokenize(batch["text"])
            indices = lookup_indices(words, common_words)
            codes, is_rare = len(units) + indices, indices < 0
            codes[is_rare] = units.of_rare(words, is_rare)
            rare_fields = [
                np.flatnonzero(is_rare).astype(np.int32),
                words.filter(is_rare),
            ]
            rare_entries = pa.StructArray.from_arrays(rare_fields, ["place", "word"])
            rare = pa.ListArray.from_arrays([0, len(rare_entries)], rare_entries)
            columns = [[pack(tokens)], [pack(codes)], rare]
            yield pa.record_batch(columns, ["tokens", "codes", "rare"])

    schema = "tokens binary, codes binary, rare array<struct<place: int, word: string>>"
    encoded_df = texts.mapInArrow(encode, schema).withColumn(
        "batch", F.monotonically_increasing_id()
    )
    unit_lookups = (
        np.append(np.arange(len(units)), column.to_numpy())
        for column in common.columns[1:]
    )
    return encoded_df, *unit_lookups


def _fit_initial_classes(
    encoded_df: DataFrame,
    initial_units: np.ndarray,
    layout: BigramLayout,
    max_sweeps: int,
) -> np.ndarray:
    """Return an initial class for each frequent word and each suffix bucket."""
    size = layout.shared

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size**2, np.int64)
        for row in iter_rows(split_oversized_batches(batches)):
            units = initial_units[unpack(row["codes"])][unpack(row["tokens"])]
            np.add.at(counts, np.roll(units, 1) * size + units, 1)
        for block in range(MATRIX_BLOCKS):
            cells = block + MATRIX_BLOCKS * np.flatnonzero(
                counts[block::MATRIX_BLOCKS] > 0
            )
            if len(cells):
                yield pack_row(block, cells, counts[cells])

    partial_df = encoded_df.select("tokens", "codes").mapInArrow(
        count_partition, PACKED_COUNTS
    )
    bigrams = fill_from_packed_counts(
        np.zeros(size**2), sum_by_block(partial_df)
    ).reshape(size, size)
    classes = exchange_classes(bigrams, layout.n_classes, max_sweeps)
    return classes.astype(np.min_scalar_type(layout.n_classes - 1))


def _assign_unit_ids(
    counts_df: DataFrame, units: UnitIndex, n_blocks: int
) -> DataFrame:
    """Add each word's initial id in ``units`` (``first_unit``) and its final id (``unit``)."""
    words_df = with_batch_columns(
        counts_df, lambda words: [units.of(words)], "first_unit bigint", F.col("word")
    )
    needs_own_unit = (F.col("first_unit") >= len(units.frequent)) & (F.col("count") > 1)
    block_window = Window.partitionBy("block").orderBy("word")
    slot = F.row_number().over(block_window).cast("long") - 1
    return (
        words_df.filter(needs_own_unit)
        .withColumn("block", F.pmod(F.xxhash64("word"), F.lit(n_blocks)))
        .withColumn("unit", len(units) + slot * n_blocks + F.col("block"))
        .drop("block")
        .union(words_df.filter(~needs_own_unit).withColumn("unit", F.col("first_unit")))
    )


def _inherit_classes(
    word_units_df: DataFrame, initial_classes: np.ndarray
) -> np.ndarray:
    """Return each unit's starting class. New units inherit the class of their suffix bucket."""

    def pack_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_oversized_batches(batches):
            final_units, initial_units = (
                column.to_numpy() for column in batch.sort_by("unit").columns
            )
            yield pack_row(0, final_units, initial_classes[initial_units])

    new_units_df = word_units_df.filter("unit != first_unit").select(
        "unit", "first_unit"
    )
    size = new_units_df.agg(F.max("unit") + 1).first()[0] or len(initial_classes)
    classes = np.pad(initial_classes, (0, size - len(initial_classes)))
    return fill_from_packed_counts(
        classes, new_units_df.mapInArrow(pack_classes, PACKED_COUNTS)
    )


def _count_bigrams(
    encoded_df: DataFrame,
    final_units: np.ndarray,
    word_units_df: DataFrame,
    layout: BigramLayout,
) -> DataFrame:
    """Count all unit bigrams, looking up each rare word once per batch of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, packed_codes, overrides in zip(*batch.columns, strict=True):
                units = final_units[unpack(packed_codes.as_py())]
                if overrides.is_valid:
                    positions, rare_units = overrides.values.flatten()
                    units[positions.to_numpy()] = rare_units.to_numpy()
                yield from layout.count(units[unpack(tokens.as_py())])

    overrides_df = (
        encoded_df.select("batch", F.inline("rare"))
        .join(word_units_df.filter("unit != first_unit"), "word")
        .groupBy("batch")
        .agg(F.collect_list(F.struct("place", "unit")).alias("found"))
    )
    joined_df = encoded_df.join(overrides_df, "batch", "left").select(
        "tokens", "codes", "found"
    )
    return sum_by_block(joined_df.mapInArrow(count_partition, PACKED_COUNTS))


def _assign_word_classes(word_units_df: DataFrame, classes: np.ndarray) -> DataFrame:
    broadcast_classes = word_units_df.sparkSession.sparkContext.broadcast(classes)
    try:
        words_df = with_batch_columns(
            word_units_df,
            lambda units: [broadcast_classes.value[units.to_numpy()]],
            "class int",
            F.col("unit"),
        )
        return materialize(words_df.select("word", "count", "class"))
    finally:
        broadcast_classes.destroy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_oversized_batches(batches):
        words, tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch([words, np.bincount(tokens)], ["word", "count"])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's index into them, and the offsets of the texts.

    Appending a space to each text produces the empty end token. Rolling the tokens by one then
    gives each token's predecessor, with an end token before the first word of every text.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = token_lists.flatten().dictionary_encode()
    return (
        tokens.dictionary,
        tokens.indices.to_numpy(),
        sizes_to_offsets(token_lists.value_lengths()),
    )
