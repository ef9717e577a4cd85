"""Tests for the pipeline from documents to token IDs. The toxic word and email address are fake."""

import pytest

import corpus_pipeline
from rosterflow.llm.corpus import read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    write_corpus,
)

# IDs of the edge-case documents that each stage removes or modifies.
AFFECTED_DOC_IDS = {
    "toxicity": set(),
    "simhash_near_dedup": {1, 2, 101},
    "benchmark_decontamination": {4, 102},
    "pii": {8},
}


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, library):
    clean = [(n, generate_text(n, 300)) for n in range(100)]
    toxic = [(n, f"{generate_text(n, 300)} you zwurx") for n in range(100, 130)]
    duplicates = [(200, clean[0][1]), (201, clean[1][1] + " more")]
    contaminated_doc = (300, f"{generate_text(300, 500)} {generate_text(999, 25)}")
    pii_doc = (400, "Mail ann@example.org now")
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*clean, *toxic, *duplicates, contaminated_doc, pii_doc],
        labels=[(n, 1, int(n >= 100)) for n in range(20, 120)],
        benchmark=[(0, generate_text(999, 25))],
    )
    expected = []
    for doc_id, text in [*clean, (400, "Mail <EMAIL> now")]:
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), ids, library.decode(ids, skip_special_tokens=False))
        )
    assert sort_rows(corpus_pipeline.run(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", AFFECTED_DOC_IDS)
def test_stage_preserves_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus, name
):
    docs = read_table(spark, odd_corpus, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert {row.doc_id for row in set(rows) - set(docs.collect())} <= AFFECTED_DOC_IDS[
        name
    ]
    assert {
        n for n, _ in set(EDGE_CASE_DOCUMENTS) - {row[:2] for row in rows}
    } == AFFECTED_DOC_IDS[name]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == ["doc_id", "n_tokens", "ids", "decoded"] and result.isEmpty()
    )


def test_encoding_and_decoding_use_one_python_worker_per_task(spark, empty_corpus):
    docs = read_table(spark, empty_corpus, "documents")
    result = corpus_pipeline.encode_texts(spark, docs, empty_corpus)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
