"""Detect licence notices using n-gram matching and diagonal voting.

Document and template word trigrams are joined on their hashes. Each hit votes for its *diagonal*:
the position in the document minus the position in the template. A verbatim notice puts all votes
on one diagonal. Each inserted or deleted word shifts later votes to an adjacent one, so nearby
diagonals are merged. Candidate spans with enough votes are verified by word-level edit distance to
the template. Only hits and texts containing a candidate span are shuffled.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.corpus import (
    DOCUMENT_KEY,
    MAX_BROADCAST_ROWS,
    ascii_words,
    join_by_document,
    keyed,
    filter_by_document_keys,
    explode_shingles,
    materialize,
)
from rosterflow.llm.license_templates import PHRASES, TEMPLATES
from rosterflow.operators.columns import with_column_once
from rosterflow.workspace import create_small_table

# All non-alphanumeric ASCII characters. Listing them individually matches much faster than ranges.
SEPARATORS = "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
NGRAM_SIZE = 3
# Shorter templates are names and must match exactly: one edit could name a different licence.
MIN_WORDS_FOR_EDITS = 12
SPAN_BOUNDS = ("last_hit", "first_word", "end")


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each row of ``docs``.

    A mention holds the ``label`` and ``first_word`` of a match for one of ``phrases``. Notices come
    from :func:`find_notices`. Both arrays are sorted by position, and empty if nothing matches.
    """
    tokenized = keyed(docs, ascii_words(WORD_PATTERN).alias("words"))
    mention_arrays = [
        _find_mentions(label, _split_words(phrase)) for label, phrase in phrases.items()
    ]
    empty_mentions = F.array().cast("array<struct<first_word: int, label: string>>")
    mentions = tokenized.select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(F.concat(empty_mentions, *mention_arrays)).alias("mentions"),
    )
    notice = F.struct("first_word", "last_word", "label", "score")
    notices = find_notices(docs, templates, min_score).groupBy(*DOCUMENT_KEY)
    notices = materialize(
        notices.agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    joined = join_by_document(mentions, notices).drop("text_hash")
    return joined.withColumn("notices", F.coalesce("notices", F.array()))


def find_notices(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``label``, ``first_word``, ``last_word`` and ``score`` per notice.

    The score is ``1 - edits / template_length``, in words. When matches overlap, as with related
    licences, the one with the highest ``template_length - 2 * edits`` is kept. Ties go to the label
    that sorts last.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates, min_score)
    candidates = materialize(
        _merge_diagonals(_count_diagonal_hits(docs, catalog), catalog)
    )
    verified = _verify_spans(
        filter_by_document_keys(docs, candidates), candidates, catalog
    )

    window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "first_hit", "template", *SPAN_BOUNDS
    )
    max_previous_hit = F.max("last_hit").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    alignment_score = (F.col("length") - 2 * F.col("edits")).alias("merit")
    score = (1 - F.col("edits") / F.col("length")).alias("score")
    return (
        verified.withColumn(
            "opens", F.col("first_hit") >= max_previous_hit + NGRAM_SIZE
        )
        .withColumn("place", F.count_if("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "place")
        .agg(
            F.max(
                F.struct(alignment_score, "label", "first_word", "last_word", score)
            ).alias("best")
        )
        .select(*DOCUMENT_KEY, "best.*")
        .drop("merit")
    )


def _build_template_catalog(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], min_score: float
) -> DataFrame:
    """Build one row per template. ``letters`` maps words to characters for the edit distance."""
    rows = []
    for label, texts in templates.items():
        for words in map(_split_words, texts):
            if len(words) < NGRAM_SIZE:
                raise ValueError(
                    f"A template of {label} has fewer than {NGRAM_SIZE} words"
                )
            max_edit_ratio = 1 - min_score if len(words) >= MIN_WORDS_FOR_EDITS else 0
            word_to_char = {
                word: chr(0x10000 + i) for i, word in enumerate(dict.fromkeys(words))
            }
            rows.append(
                (
                    len(rows),
                    label,
                    words,
                    int(max_edit_ratio * len(words) + 1e-9),
                    word_to_char,
                )
            )
    if sum(len(row[2]) for row in rows) > MAX_BROADCAST_ROWS:
        raise ValueError(f"The templates have more than {MAX_BROADCAST_ROWS} words")
    base_schema = "template int, label string, words array<string>, max_edits int"
    catalog = create_small_table(
        spark, rows, f"{base_schema}, letters map<string, string>"
    )
    return catalog.withColumn("length", F.size("words"))


def _count_diagonal_hits(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count n-gram hits per document, template and diagonal."""
    ngram_hash = F.xxhash64("shingle").alias("gram")
    template_ngrams = explode_shingles(catalog.select("template", "words"), NGRAM_SIZE)
    template_ngrams = template_ngrams.select(
        "template", F.col("position").alias("offset"), ngram_hash
    )
    tokenized = keyed(docs, ascii_words(WORD_PATTERN).alias("words"))
    return (
        explode_shingles(tokenized, NGRAM_SIZE)
        .select(*DOCUMENT_KEY, "position", ngram_hash)
        .join(F.broadcast(template_ngrams), "gram")
        .withColumn("diagonal", F.col("position") - F.col("offset"))
        .groupBy(*DOCUMENT_KEY, "template", "diagonal")
        .agg(
            F.count_distinct("position").alias("votes"),
            F.min("position").alias("first_hit"),
            F.max("position").alias("last_hit"),
        )
    )


def _merge_diagonals(votes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, keeping those with enough votes given ``max_edits``.

    A band allows gaps of up to the template's ``max_edits``. A band that wide can include spurious
    hits next to a notice, so bands are also built with each smaller power of two as the gap limit.
    """
    powers = F.filter(
        F.lit([1 << n for n in range(31)]), lambda power: power < F.col("max_edits")
    )
    templates = catalog.select("template", "length", "max_edits")
    templates = templates.withColumn(
        "max_gap", F.explode(F.concat(powers, F.array("max_edits")))
    )
    window = Window.partitionBy(*DOCUMENT_KEY, "template", "max_gap").orderBy(
        "diagonal"
    )
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    num_ngrams = F.col("length") - NGRAM_SIZE + 1
    return (
        votes.join(F.broadcast(templates), "template")
        .withColumn("opens", gap > F.col("max_gap"))
        .withColumn("band", F.count_if("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "template", "max_gap", "band", "length", "max_edits")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(F.struct("first_hit", "diagonal")).alias("first"),
            F.max(F.struct("last_hit", "diagonal")).alias("last"),
        )
        .filter(F.col("votes") >= num_ngrams - NGRAM_SIZE * F.col("max_edits"))
        .select(
            *DOCUMENT_KEY,
            *("template", "first.first_hit", "last.last_hit"),
            F.greatest("first.diagonal", F.lit(0)).alias("first_word"),
            (F.col("last.diagonal") + F.col("length")).alias("end"),
        )
        .distinct()
    )


def _verify_spans(docs: DataFrame, spans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep spans within ``max_edits`` of their template, adding ``edits`` and ``last_word``."""
    span = F.struct(*spans.drop(*DOCUMENT_KEY).columns)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(F.collect_list(span).alias("spans"))
    texts = keyed(docs, "text").dropDuplicates(list(DOCUMENT_KEY))
    span_words = F.slice(
        "words", F.col("span.first_word") + 1, F.expr("span.end - span.first_word")
    )

    def encode_words(words_col: str) -> Column:
        chars = F.transform(words_col, lambda word: F.try_element_at("letters", word))
        return F.array_join(chars, "", null_replacement="?")

    return (
        with_column_once(
            join_by_document(texts, spans_by_doc, "inner"),
            "words",
            ascii_words(WORD_PATTERN),
        )
        .withColumn("span", F.explode("spans"))
        .select(*DOCUMENT_KEY, "span.*", span_words.alias("quoted"))
        .join(F.broadcast(catalog), "template")
        .withColumn(
            "edits", F.levenshtein(encode_words("quoted"), encode_words("words"))
        )
        .filter(F.col("edits") <= F.col("max_edits"))
        .withColumn("last_word", F.col("first_word") + F.size("quoted") - 1)
    )


def _find_mentions(label: str, phrase: list[str]) -> Column:
    """Return the start position and label of each occurrence of ``phrase`` in ``words``."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda start: F.slice("words", start + 1, len(phrase)) == F.lit(phrase),
    )
    has_all_words = F.forall(
        F.lit(phrase), lambda word: F.array_contains("words", word)
    )
    return F.transform(
        F.when(has_all_words, starts).otherwise(F.array()),
        lambda start: F.struct(start.alias("first_word"), F.lit(label).alias("label")),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
