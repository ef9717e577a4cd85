"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, including extra ones. Null text is treated as empty, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import bpe
from rosterflow.llm.corpus import read_table, materialize
from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.pii import mask_pii, train_tagger
from rosterflow.llm.pii_examples import generate_synthetic_examples
from rosterflow.llm.simhash import drop_near_duplicates
from rosterflow.llm.tokenizer_file import TokenizerFile
from rosterflow.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item."""
    benchmark_items = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_items, shingle_words=5, threshold=0.8)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``<EMAIL>``. No rows are dropped."""
    return mask_pii(docs, train_tagger(generate_synthetic_examples(spark)))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token ``ids``, token count and decoded text."""
    tokenizer = TokenizerFile.read()
    # Encoding and decoding in the same task would need two Python workers per core.
    decoded = bpe.decode(materialize(bpe.encode(docs, tokenizer)), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
