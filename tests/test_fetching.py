"""Tests for HTTP fetching with stub transports. No network ports are opened."""

import io
import time
import uuid
from pathlib import Path
from urllib.error import HTTPError

import pytest

from rosterflow.plans.producer.fetch import (
    find_failed_requests,
    fetch_and_publish,
    land_responses,
    build_landing_manifest,
    landing_table,
    plan_requests,
)
from rosterflow.plans.producer.publish import quarantine_table
from rosterflow.sources import http
from rosterflow.sources.http import HttpSource
from rosterflow.sources.topics import FolderTopic
from tests.feeds import body, profile, response

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def logging_service(log_dir: Path, responses: dict, **options) -> HttpSource:
    """Build a stub that logs calls to ``log_dir`` and returns each request's responses in order."""
    log_dir.mkdir()

    def transport(url, request, timeout):
        request_id = request["request_id"]
        attempt = len(list(log_dir.glob(f"{request_id}-*")))
        start_time = time.time()
        time.sleep(0.02)
        log_entry = f"{start_time} {time.time()} {url} {timeout}"
        (log_dir / f"{request_id}-{uuid.uuid4().hex}").write_text(log_entry)
        stub_response = responses[request_id][attempt]
        if stub_response is None:
            raise TimeoutError(url)
        return stub_response

    endpoint = "https://profiles.example/?run={run_id}"
    return HttpSource(endpoint, transport, tasks=2, backoff_seconds=0, **options)


def read_logged_calls(log_dir: Path) -> list[list[str]]:
    return [path.read_text().split() for path in log_dir.iterdir()]


def test_responses_land_unchanged_and_only_once(spark, tmp_path):
    responses = {
        0: [(200, "é")],
        1: [(500, "<html>")],
        2: [None],
        3: [(204, None)],
        4: [(200, "")],
    }
    service = logging_service(tmp_path / "calls", responses, timeout_seconds=1.5)
    landing = landing_table(spark, str(tmp_path / "landing"))
    requests_df = plan_requests(spark)
    land_responses(
        requests_df.union(requests_df).filter("request_id < 3"), service, landing
    )
    land_responses(requests_df, service, landing)

    landed = {
        row.request_id: (row.http_status, row.body) for row in landing.read().collect()
    }
    assert landed == {
        request_id: attempts[0] or (None, None)
        for request_id, attempts in responses.items()
    }
    manifest = build_landing_manifest(landing.read()).orderBy("request_id").collect()
    assert [row.body_bytes for row in manifest] == [2, 6, None, None, 0]
    assert [row.body_sha256 for row in manifest[2:]] == [None, None, EMPTY_SHA256]
    call_args = [call[2:] for call in read_logged_calls(tmp_path / "calls")]
    assert call_args == [["https://profiles.example/?run=0", "1.5"]] * 5


def test_retries_transient_errors_up_to_max_attempts(spark, tmp_path):
    responses = {
        0: [None, (503, ""), (200, "")],
        1: [(404, "")],
        2: [(429, "")] * 3,
        3: [None] * 3,
    }
    service = logging_service(tmp_path / "calls", responses, attempts=3)
    fetched = service.fetch(plan_requests(spark, per_run=4)).select(
        "request_id", "http_status"
    )
    assert dict(fetched.collect()) == {0: 200, 1: 404, 2: 429, 3: None}
    assert len(read_logged_calls(tmp_path / "calls")) == 10


def test_concurrency_is_bounded(spark, tmp_path):
    responses = {request_id: [(200, "")] for request_id in range(60)}
    service = logging_service(tmp_path / "calls", responses, threads=3)
    assert service.fetch(plan_requests(spark, runs=12)).count() == 60
    spans = [
        (float(start), float(end))
        for start, end, *_ in read_logged_calls(tmp_path / "calls")
    ]
    peak_concurrency = max(
        sum(start <= ts < end for start, end in spans) for ts, _ in spans
    )
    assert 1 < peak_concurrency <= service.tasks * service.threads


def test_default_transport_returns_error_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "busy", None, io.BytesIO(f"é {timeout}".encode()))

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http.http_get("https://profiles.example/", {}, 2.0) == (503, "é 2.0", None)


@pytest.mark.parametrize(
    ("declared", "text"),
    [(";charset=latin-1", "café"), ("", None), (";charset=unknown", None)],
)
def test_non_utf8_body_lands_without_data_loss(spark, tmp_path, declared, text):
    # A data URL embeds the response body, so the real transport runs without network access.
    service = HttpSource(f"data:text/html{declared},caf%E9", tasks=1)
    landing = landing_table(spark, str(tmp_path))
    land_responses(plan_requests(spark, per_run=1), service, landing)
    assert landing.read().select("body", "raw_body").collect() == [(text, b"caf\xe9")]
    assert build_landing_manifest(landing.read()).first().body_bytes == 4


def test_run_resumes_after_landing_without_refetching(spark, tmp_path):
    responses = {request_id: [(200, body(profile()))] for request_id in range(4)} | {
        4: [None]
    }
    service = logging_service(tmp_path / "calls", responses)
    landing = landing_table(spark, str(tmp_path / "landing"))
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    land_responses(plan_requests(spark), service, landing)
    for _ in range(2):
        fetch_and_publish(plan_requests(spark), service, landing, topic, quarantine)
    assert (topic.read().count(), quarantine.read().count()) == (4, 1)
    assert len(read_logged_calls(tmp_path / "calls")) == 5


def test_retries_only_requests_without_valid_profile(dataset_of):
    rows = [
        response(0, body(profile())),
        response(1, body(profile()), http_status=500),
        response(2, None, http_status=None),
        response(3, body(profile(email=None))),
        response(3, body(profile(email=None))),
    ]
    failed = find_failed_requests(dataset_of(api_responses=rows).responses())
    assert sorted(row.request_id for row in failed.collect()) == [2, 3]
