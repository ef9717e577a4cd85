"""Test the command-line interface for the corpus operators."""

from rosterflow.llm.__main__ import JOBS, main
from tests.llm.corpora import write_corpus


def test_cli_writes_report_and_registers_all_jobs(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "a cat")])
    output_dir = str(tmp_path / "report")
    main(["token_lengths", "--data-dir", data_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).collect() == [(1, 5, 2, False)]
    assert len(JOBS) == 10
