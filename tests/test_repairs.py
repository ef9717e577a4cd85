"""Tests that each repair resolves the issues reported by its audit."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest

from rosterflow.plans.repairs import erasure
from rosterflow.plans.repairs.lost_deliveries import resend_lost_profiles
from rosterflow.plans.repairs.served_rows import repair_serving_table
from rosterflow.plans.repairs.skipped_messages import find_skipped_messages
from rosterflow.plans.serving.rebuilds import find_discrepancies
from rosterflow.settings import OUTPUT_SETTING
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable
from rosterflow.workspace import create_small_table
from tests.feeds import (
    START,
    add_file,
    body,
    message,
    minute,
    profile,
    record,
    response,
)
from tests.measuring import capture_executed_plans

HOURS = range(40)
LOST_HOURS = (3, 20, 39)


@pytest.fixture
def hourly_feed(dataset_of):
    """Build feeds of one profile per hour, with the hour as email. Three never reach the topic."""

    def build(first_retained=0, extra_messages=()):
        fetched = [
            response(n, body(profile(email=str(n))), minute(60 * n)) for n in HOURS
        ]
        delivered_hours = [
            n for n in HOURS if n >= first_retained and n not in LOST_HOURS
        ]
        messages = [
            message(n, record(email=str(n)), minute(60 * n + 1))
            for n in delivered_hours
        ]
        return dataset_of(
            api_responses=fetched, topic_messages=[*messages, *extra_messages]
        ).folder

    return build


def resend_and_collect(spark, data_dir, **time_bounds):
    messages = resend_lost_profiles(spark, data_dir, **time_bounds).collect()
    return sorted(int(row.email) for row in messages)


def test_responses_older_than_topic_retention_are_not_resent(spark, hourly_feed):
    assert resend_and_collect(spark, hourly_feed(first_retained=10)) == [20]
    assert resend_and_collect(
        spark, hourly_feed(), retained_from=minute(600), as_of=minute(9999)
    ) == [20, 39]


def test_future_timestamp_does_not_close_delivery_window(spark, hourly_feed):
    future_message = message(99, record(), START + timedelta(days=9999))
    assert resend_and_collect(spark, hourly_feed(extra_messages=[future_message])) == [
        3,
        20,
    ]


def test_resend_is_idempotent_when_messages_arrive_with_later_timestamps(
    spark, hourly_feed, configure, tmp_path
):
    configure(OUTPUT_SETTING, str(tmp_path))
    data_dir = hourly_feed()
    assert resend_and_collect(spark, data_dir) == [3, 20]
    resent_messages = [
        message(100 + n, record(email=str(n)), minute(2400)) for n in (3, 20)
    ]
    add_file(data_dir, "topic_messages", resent_messages)
    assert resend_and_collect(spark, data_dir) == []


def test_erasure_finds_emails_in_malformed_payloads_and_is_idempotent(
    spark, dataset_of, tmp_path
):
    # The malformed payloads are synthetic.
    erased = [
        record(),
        '{"email": "ZOE@mail.example',
        b"\xff zoe@mail.example\xfe ann@mail.example",
    ]
    retained = [
        None,
        record(email="chloe.zoe@mail.example"),
        r'"zoe\u0040mail.example"',
    ]
    dataset = dataset_of(
        topic_messages=[message(*args) for args in enumerate(erased + retained)],
        api_responses=[response(0, body(5, profile())), response(1, "<html>")] * 2,
    )
    emails = spark.createDataFrame(
        [(" Zoe@Mail.example ",), ("ann@mail.example",)], ["email"]
    )
    stores = erasure.feed_stores(dataset)
    receipts = sorted(erasure.erase(emails, stores, str(tmp_path)).collect())
    assert receipts == [
        ("ann@mail.example", 0, 0, 1, 0),
        ("zoe@mail.example", 0, 0, 3, 1),
    ]

    tables = {name: ParquetTable(spark, str(tmp_path / name)).read() for name in stores}
    assert all(
        tables[name].schema == store.rows.schema for name, store in stores.items()
    )
    assert sorted(row.msg_offset for row in tables["messages"].collect()) == [3, 4, 5]
    assert [row.body for row in tables["responses"].collect()] == ["<html>"] * 2
    cleaned = {
        name: store._replace(rows=tables[name]) for name, store in stores.items()
    }
    rerun_receipts = erasure.erase(emails, cleaned, str(tmp_path / "again"))
    assert [row[1:] for row in rerun_receipts.collect()] == [(0, 0, 0, 0)] * 2


def test_erasure_finds_emails_regardless_of_quote_position(spark, dataset_of, tmp_path):
    # The payloads are random bytes, and many are not valid UTF-8.
    choices = random.Random(5).choices
    payloads = [
        bytes(choices(b'aB.@@"" \\\n\x00\xc3\xf0', k=n % 20)) for n in range(600)
    ]
    expected_counts = Counter(
        token.decode()
        for payload in payloads
        for token in set(re.findall(rb"[\w.+@-]+", payload.lower()))
        if b"@" in token
    )
    dataset = dataset_of(
        topic_messages=[message(*args) for args in enumerate([None, *payloads])]
    )
    emails = spark.createDataFrame(
        [(email,) for email in [None, "", *expected_counts]], "email string"
    )
    stores = {"messages": erasure.feed_stores(dataset)["messages"]}
    assert (
        dict(erasure.erase(emails, stores, str(tmp_path)).collect()) == expected_counts
    )


@pytest.fixture
def erasure_plans(spark, tiny_dir, tmp_path, as_if_large):
    """Return a function that erases a few people's records and returns the executed plans."""

    def run():
        dataset = Dataset(spark, tiny_dir)
        emails = dataset.served().filter("email < 'c'")
        stores = erasure.feed_stores(dataset)
        return capture_executed_plans(
            spark, lambda: erasure.erase(emails, stores, str(tmp_path)).collect()
        )

    return run


def test_erasure_does_not_run_regex_on_full_payloads(erasure_plans):
    assert set(re.findall(r"regexp_extract_all\((\w+)", erasure_plans())) == {
        "array_join"
    }


def test_erasure_scans_email_list_once_per_search_and_avoids_sort_merge_join(
    erasure_plans,
):
    plans = erasure_plans()
    # One scan each for the initial search, the post-write verification and the receipts.
    assert len(re.findall(r"FileScan parquet \[address#\d+\]", plans)) == 3
    assert "ShuffledHashJoin" in plans and "SortMergeJoin" not in plans


def test_erasure_deletes_by_store_key_and_reports_incompletely_erased_store(
    spark, tmp_path
):
    def make_store(key_type, *rows):
        return erasure.Store(
            create_small_table(spark, rows, f"id {key_type}, text string"),
            "text",
            ["id"],
        )

    emails = create_small_table(spark, [("a@b",), ("c@d",), (None,)], "email string")
    stores = {
        "numbers": make_store(
            "int", (1, "a@b A@B"), (1, "a@b"), (1, "other"), (2, None), (None, "")
        ),
        "empty": make_store("int"),
        "words": make_store("string", ("1", "x@y"), ("two", "a@b"), ("", "a@b")),
    }
    receipts = sorted(erasure.erase(emails, stores, str(tmp_path)).collect())
    assert receipts == [("a@b", 1, 0, 2), ("c@d", 0, 0, 0)]
    retained = [
        set(ParquetTable(spark, str(tmp_path / name)).read().collect())
        for name in stores
    ]
    assert retained == [{(2, None), (None, "")}, set(), {("1", "x@y")}]

    stores = {"empty": make_store("int"), "keyless": make_store("int", (None, "c@d"))}
    with pytest.raises(RuntimeError, match="keyless still mentions"):
        erasure.erase(emails, stores, str(tmp_path))


def test_repaired_table_differs_from_archive_only_by_later_edits(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    repaired = repair_serving_table(dataset.archive(), dataset.served())
    discrepancies = find_discrepancies(dataset.archive(), repaired).collect()
    assert {row.finding for row in discrepancies} == {"newer", "unarchived"}


def test_only_gaps_before_committed_offset_count_as_skipped(dataset_of):
    ranges = [(0, 2, START), (2, 4, None), (5, 6, START)]
    offset_log = [
        {"checkpoint_id": 1, "batch_id": batch_id, "msg_partition": 0}
        | {"from_offset": start, "until_offset": end, "committed_at": committed_at}
        for batch_id, (start, end, committed_at) in enumerate(ranges)
    ]
    messages = [message(offset, record()) for offset in range(8)]
    dataset = dataset_of(topic_messages=messages, consumer_offsets=offset_log)
    skipped = find_skipped_messages(dataset.topic().read(), dataset.offset_log())
    assert sorted(row.msg_offset for row in skipped.collect()) == [2, 3, 4]
