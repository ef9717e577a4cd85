"""Test consistent weighted sampling against a reference implementation and weighted Jaccard."""

import math
import re
import struct
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterflow.llm.fingerprints import (
    fingerprint_terms,
    fingerprint_texts,
    fingerprint_similarity,
)
from rosterflow.llm.reports import document_fingerprints
from tests.llm.corpora import frame, generate_text, read_rows


def count_words(text):
    return Counter(re.findall(r"[^ \t-\r]+", text.lower()) or [""])


def jaccard(left, right):
    a, b = count_words(left), count_words(right)
    return (a & b).total() / (a | b).total()


def reference_sample(text, sample_idx):
    """Return the (word, step) sampled by Ioffe's algorithm, with no fast path for single words."""

    def hash_term(word, weight):
        seed = xxhash.xxh64_intdigest(xxhash.xxh64_digest(word.encode(), 42)[::-1], 42)
        hashes = (
            xxhash.xxh64_intdigest(struct.pack("<i", 3 * sample_idx + n), seed)
            for n in range(3)
        )
        x, y, z = (-math.log(((value >> 12) + 0.5) / 2**52) for value in hashes)
        c = x + y
        r = z + math.log(c / x)
        t = math.floor(math.log(weight) / r + z / r)
        return c / (math.exp(r * (t - z / r)) * math.exp(r)), word, t

    return min(hash_term(*term) for term in count_words(text).items())[1:]


def test_sample_collisions_match_reference_implementation(spark):
    texts = [
        generate_text(1, 60),
        generate_text(1, 90),
        generate_text(1, 60) + " the" * 40,
        f"{generate_text(1, 30)} " * 3,
        "",
    ]
    fingerprints = dict(
        fingerprint_texts(frame(spark, list(enumerate(texts)))).collect()
    )
    for sample_idx in range(64):
        expected = [reference_sample(text, sample_idx) for text in texts]
        actual = [
            fingerprints[n][4 * sample_idx : 4 * sample_idx + 4]
            for n in range(len(texts))
        ]
        assert list(map(expected.index, expected)) == list(map(actual.index, actual))


def test_collision_rate_reflects_term_weights(spark):
    rows = list(
        zip([0, 0, 0, 1, 1, 1], "abcabc", [0.5, 9.0, 1.0, 4.0, 3.0, 1.0], strict=True)
    )
    terms_df = spark.createDataFrame(rows, "side int, term string, weight double")
    left, right = (
        row.fingerprint for row in fingerprint_terms(terms_df, ["side"], 4096).collect()
    )
    rate = (
        spark.range(1)
        .select(fingerprint_similarity(F.lit(left), F.lit(right)))
        .first()[0]
    )
    assert rate == pytest.approx(4.5 / 14, abs=0.025)


def test_fingerprints_cover_all_documents_and_estimate_weighted_jaccard(spark, corpus):
    texts = dict(read_rows(corpus))
    fingerprints = dict(document_fingerprints(spark, corpus).collect())
    assert fingerprints.keys() == texts.keys()
    fingerprint_by_text, errors = {}, [0.0]
    for a, b in pairwise(texts):
        assert (
            fingerprint_by_text.setdefault((texts[a] or "").strip(), fingerprints[a])
            == fingerprints[a]
        )
        matches = [
            fingerprints[a][i : i + 4] == fingerprints[b][i : i + 4]
            for i in range(0, 256, 4)
        ]
        errors.append(np.mean(matches) - jaccard(texts[a] or "", texts[b] or ""))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.25


def test_query_plan_has_no_python_udfs(spark, capsys):
    fingerprint_texts(frame(spark, [(0, "text")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
