"""Exact token counting with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-size chunks regardless of word boundaries, and processing is vectorized
across the chunks of a batch. Each chunk yields a *state map* from each possible entry state to its
exit state and emitted token count. A parallel prefix scan composes the maps, so a very long text or
word needs as few array operations as many short ones.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rosterflow.llm.batches import with_batch_columns, code_points, sizes_to_offsets
from rosterflow.llm.tokenizer_file import TokenizerFile
from rosterflow.llm.transducer import START, WORD_END, MergeRules, Transducer

UNSEEN, SPACE, LETTER, DIGIT, OTHER = range(5)
# Contraction suffixes (after the apostrophe) that the pre-tokenizer treats as separate words.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Text with no match is already normalized and lowercases identically across libraries.
NON_LATIN_PATTERN = re.compile(r"[^\x00-ɏ‐-‧]")


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, chunk_symbols: int = 128
) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    A special token that appears in a text counts as one token, and a text with no words has zero.
    ``chunk_symbols`` does not affect the result. Requires no shuffle.
    """
    return with_batch_columns(
        docs, TokenCounter(tokenizer, chunk_symbols), "n_tokens bigint"
    )


class TokenCounter:
    """Counts tokens in batches of texts, caching transducer states across batches."""

    def __init__(self, tokenizer: TokenizerFile, chunk_symbols: int):
        settings = tokenizer.settings()
        self._rules = MergeRules.compile(settings["model"])
        self._speller = _SymbolEncoder(settings)
        self._chunk_symbols = chunk_symbols
        self._machine: Transducer | None = None

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if self._machine is None or self._machine.is_full():
            self._machine = Transducer(self._rules)
        symbols, offsets, special_counts = self._speller.spell(texts.to_pylist())

        n_chunks = np.maximum(-(-np.diff(offsets) // self._chunk_symbols), 1)
        first_chunks = sizes_to_offsets(n_chunks)[:-1]
        text_idx = np.repeat(np.arange(len(texts)), n_chunks)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - first_chunks[text_idx]) * self._chunk_symbols
        )
        ends = np.minimum(starts + self._chunk_symbols, offsets[text_idx + 1])
        is_last = ends == offsets[text_idx + 1]

        successors, token_counts = state_maps(
            self._machine, symbols, starts, ends, is_last
        )
        return [compose_maps(successors, token_counts)[first_chunks] + special_counts]


def state_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_last: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the state maps of all chunks as a flat list of (chunk, entry state) entries.

    Returns each entry's successor in the next chunk (-1 at the end of a text) and its emitted token
    count. Entry ``i`` is chunk ``i`` in the start state. More entries are added until every exit
    state has a matching entry in the next chunk. A word end resets the transducer to the start
    state, so the part of a chunk after its first word end is processed only once.
    """
    word_ends = np.append(np.flatnonzero(symbols >= WORD_END), len(symbols)) + 1
    resets = word_ends[np.searchsorted(word_ends, starts, side="right")]
    has_reset = resets <= ends
    resets = np.minimum(resets, ends)
    tail_states, tail_counts = transducer.run(
        symbols, np.full(len(starts), START), resets, ends
    )

    entries = targets = counts = np.empty(0, np.int64)
    frontier = np.arange(len(starts)) << 32 | START
    while len(frontier):
        chunks, states = np.divmod(frontier, 1 << 32)
        exit_states, emitted = transducer.run(
            symbols, states, starts[chunks], resets[chunks]
        )
        exit_states = np.where(has_reset[chunks], tail_states[chunks], exit_states)
        next_entries = np.where(is_last[chunks], -1, chunks + 1 << 32 | exit_states)
        entries = np.append(entries, frontier)
        targets = np.append(targets, next_entries)
        counts = np.append(counts, emitted + tail_counts[chunks])
        frontier = np.setdiff1d(next_entries[next_entries >= 0], entries)
    order = np.argsort(entries)
    return (
        np.where(targets < 0, -1, order[np.searchsorted(entries[order], targets)]),
        counts,
    )


def compose_maps(successors: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Sum the token counts from each entry to the end of its text using pointer jumping."""
    successors = successors.copy()
    token_counts = token_counts.copy()
    while len(active := np.flatnonzero(successors >= 0)):
        next_entries = successors[active]
        token_counts[active] += token_counts[next_entries]
        successors[active] = successors[next_entries]
    return token_counts


class _SymbolEncoder:
    """Encodes texts as transducer symbols: normalized UTF-8 bytes with end-of-word markers."""

    def __init__(self, settings: dict):
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        empty_model = settings["model"] | {"vocab": {}, "merges": []}
        self._without_model = json.dumps(
            settings | {"model": empty_model, "added_tokens": []}
        )

    def spell(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated symbols, per-text offsets and per-text special token counts."""
        cleaned, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts), strict=True
        )
        normalize = self._library.normalizer.normalize_str
        cleaned = [
            normalize(text) if NON_LATIN_PATTERN.search(text) else text.lower()
            for text in cleaned
        ]
        codes, starts = code_points(cleaned)
        char_classes = self._kinds_of(codes)
        non_space = char_classes != SPACE
        is_word_end = _word_ends(codes, char_classes)[non_space]
        codes = codes[non_space]

        utf8_bytes = np.frombuffer(
            codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes >> 6 != 0b10), len(utf8_bytes)
        )
        symbols = utf8_bytes.astype(np.int16)
        symbols[char_offsets[1:][is_word_end] - 1] += WORD_END
        char_counts = np.add.reduceat(non_space, starts, dtype=np.int64)
        return (
            symbols,
            char_offsets[sizes_to_offsets(char_counts)],
            np.array(special_counts),
        )

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Classify characters using the Unicode tables of ``tokenizers``, cached per code point."""
        char_classes = self._kinds[codes]
        if char_classes.all():
            return char_classes
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for code in np.unique(codes[char_classes == UNSEEN]).tolist():
            n_words = len(pre_tokenize(f"a{chr(code) * 2}a"))
            self._kinds[code] = {1: LETTER, 2: SPACE, 3: OTHER, 4: DIGIT}[n_words]
        return self._kinds[codes]

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(0x110000, UNSEEN, np.uint8)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._without_model)


def _word_ends(codes: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of the last character of each word.

    A word is a contraction, a run of letters, a single digit, or a run of other characters.
    """
    is_end = np.append(char_classes[:-1] != char_classes[1:], True) | (
        char_classes == DIGIT
    )
    apostrophes = np.flatnonzero(codes == ord("'"))
    apostrophes = apostrophes[char_classes[apostrophes - 1] != OTHER]
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction, start=1):
            positions = positions[codes[positions + offset] == ord(letter)]
        is_end[positions], is_end[positions + len(contraction)] = False, True
    return is_end
