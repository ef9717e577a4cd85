"""Predefined jobs that each apply one operator to an entire corpus.

Each job takes ``(spark, data_dir)`` and reads ``documents`` (``doc_id``, ``text``) from that
directory. Some also read ``labels`` (``doc_id``, ``quality``, ``toxic``) or ``benchmark``
(``item_id``, ``text``). Large outputs, such as token ids, are reported as SHA-256 digests.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import bpe
from rosterflow.llm.batches import with_batch_columns, sizes_to_offsets, split_at
from rosterflow.llm.class_model import score_texts, train_class_model
from rosterflow.llm.corpus import is_held_out, read_table, text_or_empty
from rosterflow.llm.decontamination import find_contained_items
from rosterflow.llm.fingerprints import fingerprint_texts
from rosterflow.llm.licenses import scan_licenses
from rosterflow.llm.pii import detect_pii, train_tagger
from rosterflow.llm.pii_examples import generate_synthetic_examples
from rosterflow.llm.pii_patterns import PATTERN_KINDS
from rosterflow.llm.quality import score_quality, train_quality
from rosterflow.llm.simhash import near_duplicate_groups
from rosterflow.llm.token_counts import count_tokens
from rosterflow.llm.tokenizer_file import TokenizerFile
from rosterflow.llm.toxicity import score_toxicity, train_toxicity

CONTEXT_TOKENS = 2048
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
JUNK, ABUSIVE, CLEAN = range(3)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a signature per document for estimating pairwise similarity."""
    return fingerprint_texts(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on 90% of the corpus.

    ``base_score`` is the unigram baseline, and ``held_out`` flags the remaining 10%.
    """
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end`` and count pattern matches by kind."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagger = train_tagger(generate_synthetic_examples(spark))
    return detect_pii(_read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document. Token ids are hashed as little-endian 32-bit integers."""

    def hash_token_ids(id_lists: pa.ListArray) -> list:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        ids_per_doc = split_at(ids, sizes_to_offsets(id_lists.value_lengths()))
        return [[hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc]]

    tokenizer = TokenizerFile.read()
    decoded = bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer), tokenizer
    )
    return with_batch_columns(
        decoded, hash_token_ids, "ids_sha256 string", F.col("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    The base columns cover mentions only, while ``labels`` also includes verified notices.
    ``score`` is the highest notice score, or 0 if there are no notices.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").cast("long").alias("first_word"),
        F.array_max("mentions.first_word").cast("long").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    return count_tokens(_read_documents(spark, data_dir), TokenizerFile.read()).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document on the scale junk (0), well-formed but abusive (1), clean (2).

    ``keep`` is true when the probability of a grade above junk is at least 0.5.
    """
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    well_formed_grade = F.when(F.col("toxic") == 1, ABUSIVE).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_formed_grade
    )
    ratings = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .withColumn("grade", grade)
    )
    return score_quality(docs, train_quality(docs, ratings), min_grade=ABUSIVE).select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("keep"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the 20% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item."""
    items = read_table(spark, data_dir, "benchmark")
    return find_contained_items(_read_documents(spark, data_dir), items).drop(
        "text_hash"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
