"""End-to-end CLI tests using local directories."""

from urllib.parse import quote

import pytest

from rosterflow.catalog import jobs
from rosterflow.cli import main
from rosterflow.expected import expected_sql
from rosterflow.schemas import VALUE_FIELDS
from rosterflow.sources.tables import ParquetTable
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.ingest import profile_table, record_table
from rosterflow.streaming.producer import responses_to_table
from tests.comparing import as_table, assert_same_table, run_sql
from tests.feeds import body, minute, profile, response


def run(*words, **options):
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_describes_every_job(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(jobs())


def test_publish_then_ingest(spark, tiny_dir, tmp_path):
    topic = tmp_path / "topic"
    table = tmp_path / "table"
    responses = f"{tiny_dir}/api_responses.parquet"
    run(
        "publish",
        "--legacy-spacing",
        responses=responses,
        topic=topic,
        report=tmp_path / "bad",
    )
    paths = {"checkpoint": tmp_path / "run", "rejects": tmp_path / "rejects"}
    run("ingest", topic=topic, table=table, key="email", **paths)
    stored = profile_table(spark, str(table)).read().select("email", *VALUE_FIELDS)
    assert_same_table(
        as_table(stored), run_sql(expected_sql(responses_to_table), tiny_dir)
    )


def test_fetch_then_ingest(spark, tmp_path):
    # A data URL embeds the response body, so the real transport runs without network access.
    endpoint = f"data:application/json,{quote(body(profile()))}"
    paths = {name: tmp_path / name for name in ("topic", "landing", "quarantine")}
    for _ in range(2):
        run("fetch", endpoint=endpoint, tasks=1, attempts=1, first_run=3, **paths)
    run(
        "ingest",
        topic=paths["topic"],
        table=tmp_path / "table",
        checkpoint=tmp_path / "run",
    )
    stored = record_table(spark, str(tmp_path / "table")).read().collect()
    assert [row.full_name for row in stored] == ["Ms. Zoë Martin"] * 5


def test_publish_days_is_idempotent(spark, dataset_of, tmp_path):
    dataset = dataset_of(api_responses=[response(0, body(profile()))])
    responses = f"{dataset.folder}/api_responses.parquet"
    paths = {name: tmp_path / name for name in ("topic", "ledger")}
    for _ in range(2):
        run("publish-days", responses=responses, day="2024-09-18", **paths)
    assert FolderTopic(spark, str(paths["topic"])).read().count() == 1


def test_publish_days_reads_daily_partitions(spark, dataset_of, tmp_path):
    rows = [response(day, body(profile()), minute(1440 * day)) for day in range(3)]
    responses = f"{dataset_of(api_responses=rows).folder}/api_responses.parquet"
    paths = {name: tmp_path / name for name in ("topic", "ledger", "by_day")}
    run(
        "file-by-day",
        responses=responses,
        by_day=paths["by_day"],
        checkpoint=tmp_path / "run",
    )
    run("publish-days", day="2024-09-19", last_day="2024-09-25", **paths)
    assert FolderTopic(spark, str(paths["topic"])).read().count() == 2


def test_erase_reads_emails_from_text_file(spark, dataset_of, tmp_path):
    dataset = dataset_of(api_responses=[response(0, body(profile()))])
    (tmp_path / "list.txt").write_text("zoe@mail.example\n")
    run(
        "erase",
        emails=tmp_path / "list.txt",
        data_dir=dataset.folder,
        output=tmp_path / "out",
    )
    receipts = ParquetTable(spark, str(tmp_path / "out" / "receipts")).read()
    assert receipts.collect() == [("zoe@mail.example", 0, 0, 0, 1)]


def test_run_passes_time_arguments_to_job(spark, tiny_dir, tmp_path):
    output = tmp_path / "restored"
    run(
        "run",
        "restore_as_of",
        data_dir=tiny_dir,
        output=output,
        time="cut_off=2024-07-01",
    )
    assert {row.origin for row in spark.read.parquet(str(output)).collect()} == {
        "archive"
    }


@pytest.mark.parametrize(
    "line",
    [
        "ingest --topic t --table t --checkpoint c --key email",
        "publish --topic t --responses r",
        "run api_health --data-dir d --time start=2024-01-01",
        "run no_such_job --data-dir d",
    ],
)
def test_invalid_arguments_fail_fast(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
