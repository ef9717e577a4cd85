"""Load and validate ``tokenizers`` JSON files for BPE models with an end-of-word suffix."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
# Supported preprocessing steps. Splitting text outside the library is exact only for these.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, shipped to executors so they do not need a local copy."""

    content: str

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read and validate ``path``, which defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        # Round-trip through the library to upgrade older file formats.
        tokenizer = cls(Tokenizer.from_str(file.read_text(encoding="utf-8")).to_str())
        if not _is_supported(tokenizer.settings()):
            raise ValueError(
                f"{file} is not a lower-casing, byte-level BPE with word ends"
            )
        return tokenizer

    def settings(self) -> dict:
        """Return the parsed tokenizer configuration."""
        return json.loads(self.content)

    def pieces(self) -> dict[int, str]:
        """Map each token id to its string, including special tokens."""
        settings = self.settings()
        special = {token["id"]: token["content"] for token in settings["added_tokens"]}
        return {
            token_id: piece for piece, token_id in settings["model"]["vocab"].items()
        } | special

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``Tokenizer``, built lazily on first use in a task."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: it outlives the tokenizer and leaks memory in reused workers.
        tokenizer.model._resize_cache(0)
        return tokenizer


def _is_supported(settings: dict) -> bool:
    model = settings["model"]
    return (
        (settings["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and settings["decoder"] is None
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["ignore_merges"]
        )
        and all(map(_is_plain_special_token, settings["added_tokens"]))
    )


def _is_plain_special_token(token: dict) -> bool:
    """Return True for a special token like ``<|end|>`` that matches anywhere in the raw text."""
    has_options = any(
        token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return not has_options and not re.search(r"[\s.,]", token["content"])
