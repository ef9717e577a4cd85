"""Streams must give the same result for any order of arrival, batching, restart or failure.

Each built-in job persists its output and is rerun after each new file arrives, restarting from
its existing checkpoint and tables.
"""

import inspect
import random
import time
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rosterflow.expected import expected_sql
from rosterflow.settings import OUTPUT_SETTING, SLICE_ROWS_SETTING
from rosterflow.sources import tables
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.folders import Folder
from rosterflow.sources.tables import ParquetTable
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming import (
    bursts,
    change_feed,
    country_index,
    counts,
    dead_letters,
    delivery,
    growth,
    ingest,
    landing,
    producer,
    resends,
    serving,
)
from rosterflow.streaming.batches import StreamRun, time_range_filter
from tests.comparing import as_table, assert_same_table, query, collect_rows, run_sql
from tests.feeds import START, add_file, message, minute, record, response
from tests.measuring import capture_executed_plans, count_rows_read_and_shuffled

STREAMED_TABLES = ("api_responses", "topic_messages")
NUM_BATCHES = 3


class StreamingTestHarness:
    """Delivers randomly ordered input to a job in batches, injecting failures in between."""

    def __init__(self, feed, dataset, work, monkeypatch):
        self.feed = feed
        self.dataset = dataset
        self.work = work
        self.monkeypatch = monkeypatch
        monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)

    def deliver(self, batch_index):
        for name in STREAMED_TABLES:
            shuffled = random.Random(1).sample(self.feed[name], len(self.feed[name]))
            add_file(self.dataset.folder, name, shuffled[batch_index::NUM_BATCHES])

    def run(self, job):
        return job(self.dataset.spark, self.dataset.folder)

    def run_in_waves(self, job):
        self.deliver(0)
        self.run(job)
        self.deliver(1)
        self._fail_after_first_write(job)
        self.fail_before_commit(job)
        self.deliver(2)
        return self.run(job)

    def run_with_new_checkpoint(self, job):
        new_run = StreamRun(str(self.work / "new_checkpoint"))
        self.monkeypatch.setattr(inspect.getmodule(job), "StreamRun", lambda _: new_run)
        return self.run(job)

    def check(self, result_df, job):
        assert_same_table(
            as_table(result_df), run_sql(expected_sql(job), self.dataset.folder)
        )

    def _fail_after_first_write(self, job):
        original_rename = Folder.rename

        def rename_and_fail(folder, name):
            original_rename(folder, name)
            raise OSError("planned failure")

        self._run_broken(job, Folder, "rename", rename_and_fail)

    def fail_before_commit(self, job):
        original_start = StreamRun.start

        def start_with_failing_handler(run, stream_df, batch_handler, *mode):
            def handle_and_fail(batch_df, label):
                batch_handler(batch_df, label)
                raise OSError("planned failure")

            return original_start(run, stream_df, handle_and_fail, *mode)

        self._run_broken(job, StreamRun, "start", start_with_failing_handler)

    def _run_broken(self, job, *patch_args):
        with self.monkeypatch.context() as patcher:
            patcher.setattr(*patch_args)
            with pytest.raises(StreamingQueryException, match="planned failure"):
                self.run(job)


@pytest.fixture
def drill(awkward_feed, dataset_of, configure, tmp_path, monkeypatch):
    configure(OUTPUT_SETTING, str(tmp_path))
    static_data = {
        name: rows for name, rows in awkward_feed.items() if name not in STREAMED_TABLES
    }
    return StreamingTestHarness(
        awkward_feed, dataset_of(**static_data), tmp_path, monkeypatch
    )


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_append, ingest.resume_from_offsets, dead_letters.route_dead_letters],
)
def test_append_streams_write_each_message_exactly_once(drill, job):
    drill.check(drill.run_in_waves(job), job)


@pytest.mark.parametrize(
    "job",
    [
        producer.stream_publish,
        counts.stream_country_counts,
        counts.stream_error_alerts,
        change_feed.stream_change_feed,
        delivery.stream_delivery_match,
        country_index.stream_country_table,
        growth.stream_new_profiles,
    ],
)
def test_keyed_streams_recover_from_checkpoint_loss(drill, job):
    drill.check(drill.run_in_waves(job), job)
    drill.check(drill.run_with_new_checkpoint(job), job)


def test_landing_writes_each_request_exactly_once_despite_failures(drill):
    job = landing.partition_landing
    for batch_index in range(NUM_BATCHES):
        drill.deliver(batch_index)
        drill.fail_before_commit(job)
    drill.check(drill.run(job), job)
    drill.check(drill.run_with_new_checkpoint(job), job)


def test_late_response_changes_only_its_date_partition(spark, dataset_of, tmp_path):
    store = landing.DailyLanding(spark, str(tmp_path))
    store.write(
        dataset_of(
            api_responses=[response(n, "", minute(n)) for n in (-1, 1)]
        ).responses()
    )
    files_before = set(store.read().inputFiles())
    store.write(
        dataset_of(
            api_responses=[response(n, "", minute(n)) for n in (-1, 2)]
        ).responses()
    )
    day_df = store.read_days(START.date())
    assert set(store.read().inputFiles()) - files_before < set(day_df.inputFiles())
    assert all(f"utc_day={START.date()}" in file for file in day_df.inputFiles())
    assert sorted(row.request_id for row in day_df.collect()) == [1, 2]


def test_outlier_timestamp_adds_only_its_hour_to_time_range_filter(dataset_of):
    def make_responses(*minutes):
        return dataset_of(
            api_responses=[response(n, "", minute(n)) for n in minutes]
        ).responses()

    in_range = time_range_filter(
        make_responses(-(10**7), 5, 70), "fetched_at", timedelta(minutes=10)
    )
    filtered_df = make_responses(-(10**7), -5000, -11, -10, 60, 130, 131).filter(
        in_range
    )
    assert sorted(row.request_id for row in filtered_df.collect()) == [
        -(10**7),
        -10,
        60,
        130,
    ]


@pytest.mark.parametrize(
    "job",
    [
        change_feed.stream_change_feed,
        country_index.stream_country_table,
        growth.stream_new_profiles,
    ],
)
def test_small_batch_avoids_full_state_scan(
    spark, dataset_of, configure, tmp_path, job
):
    def make_profile(profile_id, **overrides):
        return record(email=f"p{profile_id}@mail.example", **overrides)

    configure(OUTPUT_SETTING, str(tmp_path))
    dataset = dataset_of(
        topic_messages=[
            message(n, make_profile(n % 30_000), minute(n / 10)) for n in range(60_000)
        ],
        served_profiles=[
            make_profile(n, updated_at=minute(-5)) for n in range(20_000, 50_000)
        ],
    )
    job(spark, dataset.folder)
    updates = [
        (5, 7000),
        (25_000, 7000),
        (45_000, 7000),
        (99_999, 7000),
        (12_345, 2000),
    ]
    rows = [
        message(60_000 + n, make_profile(n, country="Peru"), minute(m))
        for n, m in updates
    ]
    add_file(dataset.folder, "topic_messages", rows)

    num_read, num_shuffled = count_rows_read_and_shuffled(
        spark, lambda: job(spark, dataset.folder)
    )
    assert 0 < num_read < 6000 and num_shuffled < 1000
    expected = run_sql(expected_sql(job), dataset.folder)
    assert_same_table(as_table(job(spark, dataset.folder)), expected)


def test_change_feed_rereads_only_hot_keys(spark, dataset_of, configure, tmp_path):
    def make_message(offset, event_minute):
        email = f"p{offset if offset % 10 else 0}@mail.example"
        return message(
            offset, record(email=email, postcode=offset), minute(event_minute)
        )

    configure(OUTPUT_SETTING, str(tmp_path))
    configure(SLICE_ROWS_SETTING, "200")
    dataset = dataset_of(topic_messages=[make_message(n, n) for n in range(10_000)])
    job = partial(change_feed.stream_change_feed, spark, dataset.folder)
    # All messages are read three times: for the history, the last writes and the comparison.
    assert 30_000 < count_rows_read_and_shuffled(spark, job)[0] < 35_000

    # One late message reloads the hot key's full history, which must also be sliced.
    add_file(dataset.folder, "topic_messages", [make_message(10_000, 5)])
    assert "slice_no" in capture_executed_plans(spark, job)
    expected = run_sql(expected_sql(change_feed.stream_change_feed), dataset.folder)
    assert_same_table(as_table(job()), expected)


def test_change_feed_slicing_handles_edge_cases_and_duplicates(drill, as_if_large):
    job = change_feed.stream_change_feed
    drill.deliver(0)
    drill.check(drill.run(job), job)
    drill.deliver(1)
    drill.check(drill.run_with_new_checkpoint(job), job)


def test_change_feed_writes_no_retractions_on_initial_load(
    spark, dataset_of, configure, tmp_path
):
    def run_change_feed():
        feed_df = change_feed.stream_change_feed(spark, dataset.folder)
        return dict(feed_df.select("msg_offset", "change_type").collect())

    configure(OUTPUT_SETTING, str(tmp_path))
    rows = [message(n, record(city=None), minute(n)) for n in range(4)]
    dataset = dataset_of(
        topic_messages=[*rows, message(4, record(email=None)), message(5, None)]
    )
    assert run_change_feed() == {0: "insert"}
    assert (
        ParquetTable(spark, f"{tmp_path}/stream_change_feed/feed").read().count() == 1
    )

    late = [
        message(6, record(city=None), minute(-1)),
        message(7, record(city=""), minute(1.5)),
    ]
    add_file(dataset.folder, "topic_messages", late)
    assert run_change_feed() == {6: "insert", 7: "update", 2: "update"}


def test_bursts_merge_across_batches_without_double_counting(drill):
    job = bursts.stream_update_bursts
    drill.check(drill.run_in_waves(job), job)
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        drill.run_with_new_checkpoint(job)


def test_resends_are_deduplicated_across_batches_and_restarts(spark, drill):
    result_df = drill.run_in_waves(resends.stream_drop_resends)
    deduplicated = [tuple(row.values()) for row in collect_rows(result_df)]
    source_rows = query(
        """SELECT date_trunc('hour', msg_timestamp), sha256(msg_value), email,
                  msg_partition, msg_offset
           FROM profile_messages WHERE msg_value IS NOT NULL""",
        drill.dataset.folder,
    )
    source_tuples = {tuple(row.values()) for row in source_rows}
    assert set(deduplicated) < source_tuples
    assert sorted(row[:2] for row in deduplicated) == sorted(
        {row[:2] for row in source_tuples}
    )

    output_topic = FolderTopic(spark, str(drill.work / "stream_drop_resends" / "topic"))
    second_pass_topic = FolderTopic(spark, str(drill.work / "again"))
    seen_table = resends.seen_payloads_table(spark, str(drill.work / "passed_again"))
    run = StreamRun(str(drill.work / "checkpoint_again"))
    resends.start_deduplicating(
        output_topic, second_pass_topic, seen_table, run
    ).awaitTermination()
    assert second_pass_topic.read().count() == len(deduplicated)
    assert second_pass_topic.read().exceptAll(drill.dataset.topic().read()).isEmpty()


@pytest.mark.parametrize("job", [ingest.ingest_upsert, serving.ingest_into_served])
def test_replay_is_idempotent_for_target_and_rejects_tables(spark, drill, job):
    drill.check(drill.run_in_waves(job), job)
    drill.check(drill.run_with_new_checkpoint(job), job)
    rejects = ingest.rejects_table(spark, str(drill.work / job.__name__ / "rejects"))
    missing_key_rows = query(
        "SELECT msg_value FROM profile_messages WHERE coalesce(email, '') = ''",
        drill.dataset.folder,
    )
    rejected_counts = Counter(row.msg_value for row in rejects.read().collect())
    assert rejected_counts == Counter(row["msg_value"] for row in missing_key_rows)


def test_serving_table_validates_existence_and_schema(spark, tiny_dir, tmp_path):
    served_df = Dataset(spark, tiny_dir).served()
    with pytest.raises(FileNotFoundError):
        serving.ServingTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="postcode"):
        serving.ServingTable.create(served_df.drop("postcode"), str(tmp_path))
    ParquetTable(spark, str(tmp_path)).write(spark.range(1))
    with pytest.raises(ValueError, match="email"):
        serving.ServingTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        serving.ServingTable.create(served_df, str(tmp_path))


def test_each_message_is_routed_to_valid_or_dead_letter_table(
    spark, awkward_dir, tmp_path
):
    valid_table = ingest.record_table(spark, str(tmp_path / "clean"))
    dlq = dead_letters.dead_letter_table(spark, str(tmp_path / "dead"))
    topic = Dataset(spark, awkward_dir).topic()
    run = StreamRun(str(tmp_path / "run"))
    dead_letters.start_routing(topic, valid_table, dlq, run).awaitTermination()

    assert valid_table.read().dropna().count() == valid_table.read().count() > 0
    cols = ["msg_partition", "msg_offset", "msg_value"]
    rejected_df = topic.read().join(valid_table.read(), cols[:2], "left_anti")
    assert sorted(dlq.read().select(*cols).collect()) == sorted(
        rejected_df.select(*cols).collect()
    )


def test_checkpoint_takes_precedence_over_newer_offset_log(spark, dataset_of, tmp_path):
    def make_commit(batch_id, until_offset):
        offset_range = {
            "msg_partition": 0,
            "from_offset": 0,
            "until_offset": until_offset,
        }
        return {
            "checkpoint_id": 1,
            "batch_id": batch_id,
            "committed_at": START,
            **offset_range,
        }

    rows = [message(offset, record()) for offset in range(6)]
    dataset = dataset_of(topic_messages=rows[:4], consumer_offsets=[make_commit(0, 2)])
    table = ingest.record_table(spark, str(tmp_path / "table"))
    run = StreamRun(str(tmp_path / "run"))
    ingest.start_takeover(
        dataset.topic(), dataset.offset_log(), table, run
    ).awaitTermination()
    add_file(dataset.folder, "topic_messages", rows[4:])
    add_file(dataset.folder, "consumer_offsets", [make_commit(1, 99)])
    restarted_query = ingest.start_takeover(
        dataset.topic(), dataset.offset_log(), table, run
    )
    restarted_query.awaitTermination()

    assert sorted(row.msg_offset for row in table.read().collect()) == [2, 3, 4, 5]
    assert (
        sum(progress.numInputRows for progress in restarted_query.recentProgress) == 2
    )


def test_follow_mode_processes_new_messages_until_stopped(spark, dataset_of, tmp_path):
    topic = dataset_of().topic()
    table = ingest.record_table(spark, str(tmp_path / "table"))
    run = StreamRun(str(tmp_path / "run"), follow=True, interval="0 seconds")
    streaming_query = ingest.start_append(topic, table, run)
    try:
        streaming_query.processAllAvailable()
        topic.write(
            dataset_of(topic_messages=[message(0, record(), minute(1))]).topic().read()
        )
        deadline = time.monotonic() + 60
        while table.read().isEmpty() and time.monotonic() < deadline:
            streaming_query.processAllAvailable()
        assert streaming_query.isActive and table.read().count() == 1
    finally:
        streaming_query.stop()
