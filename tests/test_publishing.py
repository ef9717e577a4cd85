"""Tests for what the producer publishes, quarantines and reports, including reruns and failures."""

import json
from datetime import timedelta

import pytest

from rosterflow.operators.messages import decode_lossless
from rosterflow.plans.producer.daily import reconcile_ledger, ledger_table, publish_days
from rosterflow.plans.producer.publish import (
    publish_all_or_nothing,
    publish_until_failure,
    publish_valid,
    quarantine_table,
    republish_table,
    stopped_runs_table,
)
from rosterflow.schemas import RECORD_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.topics import FolderTopic
from tests.feeds import ABSENT, START, body, minute, profile, response, sendable

VALID_BODY = body(profile())
DAY = START.date()


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def report(spark, tmp_path):
    return stopped_runs_table(spark, str(tmp_path / "report"))


def test_run_stops_at_first_failure_and_is_reported(dataset_of, topic, report):
    bodies = [
        body(profile(first_name=None, email=None)),
        body(profile(city=ABSENT)),
        VALID_BODY,
        "",
    ]
    rows = [response(request_id, text) for request_id, text in enumerate(bodies)]
    responses = dataset_of(
        api_responses=[*rows, *rows, response(9, VALID_BODY, run_id=1)]
    ).responses()
    publish_until_failure(responses, topic, report)

    assert report.read().collect() == [(0, 1, [("location.city", "missing")])]
    published = topic.read().orderBy("msg_partition", "msg_offset").collect()
    assert [row.msg_key for row in published] == [None, None]
    first, second = (json.loads(row.msg_value) for row in published)
    assert tuple(first) == RECORD_FIELDS
    assert (first["full_name"], first["email"]) == (f"Ms. None{' ' * 27}Martin", None)
    assert second["location"] == f"12,{' ' * 26}Rue Haute"


def test_quarantine_stores_raw_body_and_validation_errors(
    spark, dataset_of, topic, tmp_path
):
    responses = dataset_of(
        api_responses=[response(0, "<html>"), response(1, VALID_BODY)] * 2
    ).responses()
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    publish_valid(responses, topic, quarantine)
    quarantined = quarantine.read().select("body", "faults")
    assert quarantined.collect() == [("<html>", [("body", "not_json")])]
    assert [row.full_name for row in decode_lossless(topic.read()).collect()] == [
        "Ms. Zoë Martin"
    ]


def test_cache_eviction_between_writes_loses_no_requests(spark, awkward_dir, topic):
    quarantined = []

    class CacheClearingSink:
        def write(self, rows, label=None):
            spark.catalog.clearCache()
            quarantined.extend(rows.collect())

    responses = Dataset(spark, awkward_dir).responses()
    publish_valid(responses, topic, CacheClearingSink())
    request_count = responses.select("request_id").distinct().count()
    assert topic.read().count() + len(quarantined) == request_count


def test_strict_publishing_sends_all_or_nothing(dataset_of, topic):
    responses = dataset_of(
        api_responses=[response(0, VALID_BODY), response(1, "")]
    ).responses()
    with pytest.raises(Exception, match="Invalid response to request 1"):
        publish_all_or_nothing(responses, topic)
    assert topic.read().count() == 0
    publish_all_or_nothing(responses.filter("request_id = 0"), topic)
    assert topic.read().count() == 1


def test_write_failure_fails_the_job(spark, dataset_of, report, tmp_path):
    (tmp_path / "taken").write_text("a file where the topic's folder should be")
    responses = dataset_of(api_responses=[response(0, VALID_BODY)]).responses()
    topic = FolderTopic(spark, str(tmp_path / "taken" / "topic"))
    with pytest.raises(Exception, match="taken"):
        publish_until_failure(responses, topic, report)


@pytest.fixture
def three_days(dataset_of):
    minutes = [-1, 0, 0, 1439, 1440]
    rows = [
        response(i, VALID_BODY, minute(elapsed)) for i, elapsed in enumerate(minutes)
    ]
    return dataset_of(
        api_responses=[*rows, rows[1], response(9, "", run_id=1)]
    ).responses()


def test_publishes_only_requested_days_exactly_once(spark, three_days, topic, tmp_path):
    ledger = ledger_table(spark, str(tmp_path / "ledger"))
    publish_days(three_days, topic, ledger, DAY)
    assert ledger.read().collect() == [(DAY, 2, 4, 3, 1)]
    assert topic.read().count() == 3

    publish_days(three_days, topic, ledger, DAY - timedelta(5), DAY + timedelta(5))
    reconciled = reconcile_ledger(ledger.read(), topic.read())
    assert sorted(reconciled.collect()) == sorted(ledger.read().collect())
    assert topic.read().count() == 5


def test_rerun_completes_day_with_missing_ledger_entry(
    spark, three_days, topic, tmp_path
):
    lost_ledger, ledger = (
        ledger_table(spark, str(tmp_path / name)) for name in ("lost", "kept")
    )
    publish_days(three_days.filter("request_id = 1"), topic, lost_ledger, DAY)
    publish_days(three_days, topic, ledger, DAY)
    assert reconcile_ledger(ledger.read(), topic.read()).collect() == [
        (DAY, 2, 4, 3, 1)
    ]


def test_republished_table_round_trips(spark, awkward_dir):
    served = Dataset(spark, awkward_dir).served().drop("updated_at").collect()
    messages = republish_table(spark, awkward_dir).collect()
    assert len(messages) == len(served)
    assert {row[:9] for row in messages} == {
        tuple(map(sendable, row)) for row in served
    }
    for row in messages:
        keys = tuple(json.loads(row.payload, parse_constant=pytest.fail))
        assert keys == RECORD_FIELDS == tuple(row.json_keys.split(","))
