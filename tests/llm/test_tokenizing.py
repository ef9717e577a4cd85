"""Tests for BPE encoding, decoding and token counts against the ``tokenizers`` library."""

import hashlib
import json
import random
import struct
from itertools import product
from mmap import PAGESIZE
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import bpe, transducer
from rosterflow.llm.reports import bpe_round_trip, token_lengths
from rosterflow.llm.token_counts import TokenCounter
from rosterflow.llm.tokenizer_file import TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    sort_rows,
    generate_text,
    read_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'srevlmdta A1.!\ń̸<İΣß中😀\xa0\x1c​’",
    "<|endoftext|>",
    "ing",
    "the",
]


def encode_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def counter(tokenizer):
    return TokenCounter(tokenizer, chunk_symbols=5)


def test_round_trip_ids_and_text_match_library(spark, corpus, library):
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = encode_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = map(hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), decoded))
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sort_rows(bpe_round_trip(spark, corpus).collect()) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_words", [0, 300, 500_000])
def test_ids_do_not_depend_on_which_words_are_broadcast(
    spark, tokenizer, library, as_if_large, broadcast_words
):
    # Use enough distinct words to push their character codes past the Unicode surrogate range.
    numbers_doc = (2000, " ".join(map(str, range(60_000))))
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(generate_edge_case_texts(500), start=1000),
        numbers_doc,
    ]
    encoded = bpe.encode(frame(spark, docs), tokenizer, broadcast_words)
    expected = [(doc_id, encode_ids(library, text)) for doc_id, text in docs]
    assert sort_rows(encoded.collect()) == sort_rows(expected)


def test_decode_preserves_rows_and_columns_across_arrow_batches(
    spark, tokenizer, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [([320, 49407, 320], "x")] * 2 + [
        ([], None),
        (None, None),
        ([None, 99_999, 320], "y"),
    ]
    encoded = spark.createDataFrame(rows, "ids array<int>, piece string").coalesce(1)
    texts = ["a</w> <|endoftext|> a</w>"] * 2 + ["", "", "a</w>"]
    expected = [(*row, text) for row, text in zip(rows, texts, strict=True)]
    assert sort_rows(bpe.decode(encoded, tokenizer).collect()) == sort_rows(expected)


def test_token_lengths_match_library(spark, corpus, library):
    expected = []
    for doc_id, text in read_rows(corpus):
        n_tokens = len(encode_ids(library, text))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 2048))
    assert sort_rows(token_lengths(spark, corpus).collect()) == sort_rows(expected)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=4))
def test_counts_match_library_for_arbitrary_text(counter, library, texts):
    assert counter(pa.array(texts))[0].tolist() == [
        len(encode_ids(library, text)) for text in texts
    ]


def test_counts_match_library_for_contractions_repeats_and_full_vocab(
    counter, library, tokenizer
):
    subwords = [subword.removesuffix("</w>") for subword in tokenizer.pieces().values()]
    repeats = [
        unit * length
        for unit in ("a", "ha", "!", "😂", "-=")
        for length in (7, 64, 1001)
    ]
    texts = [
        *generate_edge_case_texts(3000),
        *repeats,
        " ".join(subwords),
        "".join(subwords[::25]),
    ]
    assert counter(pa.array(texts))[0].tolist() == [
        len(encode_ids(library, text)) for text in texts
    ]


def test_counts_match_library_after_state_cache_eviction(counter, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 10)
    for text in (generate_text(1, 200), *EDGE_CASE_TEXTS[1:8]):
        assert counter(pa.array([text]))[0].tolist() == [len(encode_ids(library, text))]


def test_rejects_unsupported_pre_tokenizer(tokenizer, tmp_path):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps(tokenizer.settings() | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="word ends"):
        TokenizerFile.read(str(path))


def test_per_task_tokenizers_do_not_leak_worker_memory(tokenizer):
    words = ["".join(letters) * 6 for letters in product("bcdfghjklm", repeat=4)]

    def measure_rss_mb(n_tasks):
        for _ in range(n_tasks):
            task_tokenizer = TokenizerFile(tokenizer.content).library
            assert all(encode_ids(task_tokenizer, word) for word in words)
        pa.system_memory_pool().release_unused()
        return int(Path("/proc/self/statm").read_text().split()[1]) * PAGESIZE >> 20

    baseline_mb = measure_rss_mb(2)
    assert measure_rss_mb(12) - baseline_mb < 40
