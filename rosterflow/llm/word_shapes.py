"""Extract words and word shape features from a batch of texts as NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rosterflow.llm.batches import code_points

LOWER, UPPER, DIGIT = 1, 2, 4
# Character classes for punctuation that is part of a word when between two alphanumerics.
CONNECTORS = {".": 8, "-": 16, "@": 32, "/": 64, "_": 128, "+": 128, "'": 128}


def _character_kinds() -> np.ndarray:
    """Build the character class table below U+10000. Caseless letters count as lowercase."""
    chars = np.arange(1 << 16, dtype="<u4").view("<U1")
    predicates = [np.char.isupper, np.char.isalpha, np.char.isdigit]
    table = np.select(
        [pred(chars) for pred in predicates], [UPPER, LOWER, DIGIT]
    ).astype(np.uint8)
    table[[ord(char) for char in CONNECTORS]] = list(CONNECTORS.values())
    return table


KINDS = _character_kinds()


@dataclass(frozen=True)
class Words:
    """Per-word features as parallel arrays. Words are alphanumeric runs with single connectors."""

    text: np.ndarray  # index of the source text
    start: np.ndarray  # code point offset within the source text
    length: np.ndarray
    opens_line: np.ndarray
    shape: (
        np.ndarray
    )  # character classes of the first eight runs ("Ab-12" has four runs)
    kinds: np.ndarray  # bit mask of the character classes present
    letters: np.ndarray  # first eight characters, case-folded and packed one byte each
    before: np.ndarray  # preceding punctuation, skipping up to one space, or 0 if none
    after: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Extract the words of each text, independently of the other texts in the batch."""
        codes, text_starts = code_points(texts)
        char_classes = KINDS.take(codes, mode="clip")
        is_alnum = (char_classes > 0) & (char_classes <= DIGIT)
        char_classes[1:-1] *= is_alnum[1:-1] | is_alnum[:-2] & is_alnum[2:]

        run_starts = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        run_classes = char_classes[run_starts]
        separator_runs = np.flatnonzero(run_classes == 0)
        first_runs = np.append(0, separator_runs + 1)[:-1]
        starts = run_starts[first_runs]
        ends = run_starts[separator_runs]

        is_line_start = np.zeros(len(starts) + 1, bool)
        is_line_start[np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))] = (
            True
        )
        word_counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
        text_idx = np.repeat(np.arange(len(texts)), word_counts)

        def get_punctuation(idx: np.ndarray, direction: int) -> np.ndarray:
            idx = idx + direction * (codes[idx] == ord(" "))
            return np.where(
                (char_classes[idx] == 0) & (codes[idx] > ord(" ")), codes[idx], 0
            )

        return cls(
            text=text_idx,
            start=starts - text_starts[text_idx],
            length=ends - starts,
            opens_line=is_line_start[:-1],
            shape=_pack_prefixes(run_classes, first_runs, separator_runs - first_runs),
            kinds=np.bitwise_or.reduceat(run_classes, first_runs).astype(np.int64),
            letters=_pack_prefixes(
                codes.astype(np.uint8) | 0x20, starts, ends - starts
            ),
            before=get_punctuation(starts - 1, -1).astype(np.int64),
            after=get_punctuation(ends, 1).astype(np.int64),
        )


def _pack_prefixes(
    byte_values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into an int64."""
    padded = np.append(byte_values, np.zeros(8, np.uint8))
    windows = np.ndarray(len(byte_values), "<i8", padded, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(8)] + [-1])
    return windows[starts] & masks.take(lengths, mode="clip")
