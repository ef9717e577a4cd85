"""BPE encoding via a distinct-word lookup table, and decoding via a vocabulary lookup table.

Spark splits the texts into words and groups them, so each distinct word is encoded once. Token ids
are then joined back to the word positions in two ways: a bounded-size broadcast join for the most
common words, which removes the hot keys, and a shuffle join for the rest. For the join with its
rare-word ids, each text is dictionary-encoded as one character per word (the ``shorthand`` column),
which is half the size of the text or its ids.

Splitting and the broadcast joins run on Arrow arrays inside the tasks, because one Spark row per
word or token costs several times as much.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import (
    SMALL_BATCH_BYTES,
    with_batch_columns,
    split_oversized_batches,
    limit_batch_bytes,
    sizes_to_offsets,
    lookup_indices,
    split_at,
    valid_utf8_text,
)
from rosterflow.llm.corpus import (
    DOCUMENT_KEY,
    MAX_BROADCAST_ROWS,
    join_by_document,
    keyed,
    most_frequent_words,
    materialize,
)
from rosterflow.llm.tokenizer_file import TokenizerFile

PUNCTUATION_AFTER_LATIN_LETTER = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,])"
SURROGATES = range(0xD800, 0xE000)


def encode(
    docs: DataFrame, tokenizer: TokenizerFile, broadcast_words: int = 500_000
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the text for each row of ``docs``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    A text with no words has no ids. ``broadcast_words`` does not affect the result.
    """
    words_df = word_table(docs, tokenizer)
    common = most_frequent_words(
        words_df, min(broadcast_words, MAX_BROADCAST_ROWS)
    ).toArrow()
    common = common.sort_by([("count", "descending")])
    word_encoder = _WordEncoder(common["word"].combine_chunks())
    compact_df = with_batch_columns(
        keyed(docs, "text"), word_encoder, "shorthand string, rare array<string>"
    )

    rare_df = compact_df.select(
        *DOCUMENT_KEY, F.posexplode_outer("rare").alias("position", "word")
    )
    # Use collect_set because duplicate rows produce the same positions more than once.
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_ids_df = materialize(rare_df).join(words_df, "word").repartition(*DOCUMENT_KEY)
    rare_ids_df = materialize(
        rare_ids_df.groupBy(*DOCUMENT_KEY).agg(ordered_ids.alias("rare_ids"))
    )

    joined_df = join_by_document(
        compact_df.select(*DOCUMENT_KEY, "shorthand"), rare_ids_df
    )
    expander = _TokenIdExpander(common["ids"].combine_chunks())
    input_col = F.struct("shorthand", "rare_ids")
    encoded = with_batch_columns(
        joined_df, expander, "ids array<int>", input_col, SMALL_BATCH_BYTES
    )
    return encoded.select("doc_id", "ids")


def decode(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add a ``decoded`` column with the space-joined pieces of ``ids``, including special tokens.

    This matches the library's output for a tokenizer without a decoder. The ids are joined with the
    broadcast :func:`piece_table`, which drops unknown and null ids. Null arrays count as empty.
    """
    pieces = piece_table(tokenizer)

    def join_pieces(id_lists: pa.ListArray) -> list:
        matches = pc.index_in(id_lists.flatten(), value_set=pieces["id"])
        input_offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        offsets = sizes_to_offsets(np.asarray(matches.is_valid()))[input_offsets]
        piece_lists = pa.ListArray.from_arrays(
            offsets, pieces["piece"].take(matches.drop_null())
        )
        return [pc.binary_join(piece_lists, " ")]

    return with_batch_columns(
        encoded, join_pieces, "decoded string", F.col("ids"), SMALL_BATCH_BYTES
    )


def word_table(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""

    def encode_words(words: pa.Array) -> list:
        encode_word = tokenizer.library.encode
        return [
            [
                encode_word(word, add_special_tokens=False).ids
                for word in words.to_pylist()
            ]
        ]

    limit_batch_bytes(docs.sparkSession)
    counts_df = docs.select(valid_utf8_text()).mapInArrow(
        _count_words, "word string, count bigint"
    )
    words_df = counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    return materialize(
        with_batch_columns(words_df, encode_words, "ids array<int>", F.col("word"))
    )


def piece_table(tokenizer: TokenizerFile) -> pa.RecordBatch:
    """Return the tokenizer's vocabulary as ``id`` and ``piece`` columns."""
    ids, pieces = zip(*tokenizer.pieces().items(), strict=True)
    return pa.record_batch(
        [pa.array(ids, pa.int32()), pa.array(pieces)], ["id", "piece"]
    )


@dataclass(frozen=True)
class _WordEncoder:
    """Encodes word ``n`` of ``common_words`` as code point ``n + 1``, skipping surrogates.

    All other words are encoded as 0 and returned in a separate list.
    """

    common_words: pa.Array

    def __call__(self, texts: pa.Array) -> list:
        words, word_indices, offsets = _split_words(texts)
        codes = lookup_indices(words, self.common_words) + 1
        codes[codes >= SURROGATES.start] += len(SURROGATES)
        codes = codes.astype("<u4")[word_indices]
        rare_positions = np.flatnonzero(codes == 0)
        return [
            split_at(codes.tobytes().decode("utf-32-le"), offsets),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, offsets),
                words.take(word_indices[rare_positions]),
            ),
        ]


@dataclass(frozen=True)
class _TokenIdExpander:
    """Expands each ``shorthand`` character to the ids of a common word or the next rare word."""

    common_ids: pa.ListArray

    def __call__(self, batch: pa.StructArray) -> list:
        compact_texts = batch.field("shorthand")
        rare_ids = batch.field("rare_ids").flatten()
        codes = np.frombuffer(
            "".join(compact_texts.to_pylist()).encode("utf-32-le"), "<i4"
        )
        indices = codes - 1 - len(SURROGATES) * (codes >= SURROGATES.stop)
        indices[codes == 0] = len(self.common_ids) + np.arange(len(rare_ids))
        id_lists = pa.concat_arrays(
            [self.common_ids, rare_ids.cast(self.common_ids.type)]
        ).take(indices)
        offsets = sizes_to_offsets(id_lists.value_lengths())[
            sizes_to_offsets(pc.utf8_length(compact_texts))
        ]
        return [pa.ListArray.from_arrays(offsets, id_lists.flatten())]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_oversized_batches(batches):
        words, word_indices, _ = _split_words(batch["text"])
        yield pa.record_batch([words, np.bincount(word_indices)], ["word", "count"])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the word index at each position, and the offsets of the texts.

    Only splits where the tokenizer would split under any Unicode version. The tokenizer handles
    the remaining splits.
    """
    spaced = pc.replace_substring_regex(texts, PUNCTUATION_AFTER_LATIN_LETTER, r"\1 \2")
    word_lists = pc.ascii_split_whitespace(spaced)
    words = word_lists.flatten().dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        sizes_to_offsets(word_lists.value_lengths()),
    )
