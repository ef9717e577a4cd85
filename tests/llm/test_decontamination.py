"""Test containment search against a brute-force join on all shingles."""

from pathlib import Path

import duckdb
import pytest

from rosterflow.expected import expected_sql
from rosterflow.llm import corpus as corpus_helpers
from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.reports import benchmark_leaks
from tests.comparing import assert_same_table
from tests.llm.corpora import frame, sort_rows, generate_text, write_corpus


def assert_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(str(Path(data_dir, f"{table_name}.parquet"))).create_view(
                table_name
            )
        expected = conn.sql(expected_sql(benchmark_leaks)).to_arrow_table()
    assert_same_table(benchmark_leaks(spark, data_dir).toArrow(), expected)
    return expected


def test_benchmark_leaks_match_reference_sql(spark, corpus, empty_corpus):
    assert assert_matches_sql(spark, corpus).num_rows > 0 or corpus == empty_corpus


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_no_false_negatives_at_threshold_across_item_sizes(
    spark, tmp_path, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus_helpers, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = [
        (size, generate_text(size, size)) for size in (3, 5, 9, 14, 20, 21, 36, 69, 300)
    ]
    prefixes = [
        " ".join(text.split()[:prefix_len])
        for size, text in items
        for prefix_len in range(size * 3 // 4, size + 1)
    ]
    docs = [
        (n, f"{generate_text(-n, 200)} {text.upper()}. The end")
        for n, text in enumerate(prefixes, 999)
    ]
    matches = assert_matches_sql(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert min(matches["containment"].to_pylist()) == 0.8 and matches.num_rows < len(
        docs
    )


def test_drops_only_contaminated_documents(spark):
    item = generate_text(1, 30)
    clean_docs = [
        (1, generate_text(2, 50)),
        (1, generate_text(2, 50)),
        (2, None),
        (3, generate_text(1, 15)),
        (None, "other"),
    ]
    contaminated_docs = [
        (3, item),
        (None, item),
        (4, f"{generate_text(3, 30_000)} {item} {generate_text(4, 30_000)}"),
    ]
    result_df = drop_contaminated(
        frame(spark, clean_docs + contaminated_docs),
        frame(spark, [(0, item)], "benchmark"),
    )
    assert sort_rows(result_df.collect()) == sort_rows(clean_docs)
