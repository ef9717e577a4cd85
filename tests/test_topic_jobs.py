"""Tests for topic compaction, replay, recovery and archiving."""

from collections import Counter, defaultdict
from itertools import pairwise, product

from rosterflow.plans.topic.compaction import compact, compact_topic
from rosterflow.plans.topic.recovery import recover
from rosterflow.plans.topic.replay import replay, read_time_range
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.archive import start_archiving
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import record_table, start_append
from tests.comparing import query, collect_rows
from tests.feeds import add_file, message, minute, record
from tests.measuring import count_rows_read_and_shuffled


def test_compaction_keeps_latest_records_at_contiguous_offsets(
    spark, awkward_dir, as_if_large
):
    compacted = sorted(
        collect_rows(compact_topic(spark, awkward_dir)), key=lambda row: row["email"]
    )
    expected = query(
        """SELECT email, msg_timestamp, msg_partition AS source_partition,
                  msg_offset AS source_offset, sha256(msg_value) AS value_sha256
           FROM keyed_messages WHERE recency = 1 ORDER BY email""",
        awkward_dir,
    )
    assert [{name: row[name] for name in expected[0]} for row in compacted] == expected

    offsets_by_partition = defaultdict(list)
    for row in sorted(compacted, key=lambda row: list(row.values())[1:4]):
        offsets_by_partition[row["new_partition"]].append(row["new_offset"])
    assert (
        set(offsets_by_partition) <= set(range(64)) and len(offsets_by_partition) > 32
    )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_compacted_positions_do_not_depend_on_slicing(
    spark, tiny_dir, tmp_path, request
):
    def compact_and_get_positions(name):
        target = FolderTopic(spark, str(tmp_path / name))
        compact(Dataset(spark, tiny_dir).topic().read(), target, partitions=2)
        return sorted(target.read().select("msg_key", *POSITION_COLUMNS).collect())

    unsliced_positions = compact_and_get_positions("whole")
    request.getfixturevalue("as_if_large")
    assert compact_and_get_positions("sliced") == unsliced_positions
    assert {row.msg_partition for row in unsliced_positions} == {0, 1}


def test_adjacent_replay_ranges_have_no_overlaps_or_gaps(spark, tiny_dir):
    topic = Dataset(spark, tiny_dir).topic()
    boundaries = [minute(days * 1440) for days in (-99, -5, 0, 0, 99)]
    replayed = Counter()
    for start, end in pairwise(boundaries):
        replayed.update(
            read_time_range(topic, start, end).select(*POSITION_COLUMNS).collect()
        )
    assert replayed == Counter(topic.read().select(*POSITION_COLUMNS).collect())


def test_read_ranges_applies_per_partition_offsets_across_many_partitions(dataset_of):
    partitions = [-3, *range(0, 80, 2), 2**40]
    ranges = {
        partition: (partition % 3, None if partition % 4 else 3)
        for partition in partitions
    }
    positions = list(
        product([None, -9, 1, 39, 2**41, *partitions], [None, 0, 1, 2, 2, 3])
    )
    rows = [
        message(offset, None, msg_partition=partition)
        for partition, offset in positions
    ]
    topic = dataset_of(topic_messages=rows).topic()
    expected = {
        (p, offset)
        for p, (start, end) in ranges.items()
        for offset in range(start, end or 4)
    }
    actual = topic.read_ranges(ranges).select(*POSITION_COLUMNS).collect()
    assert Counter(actual) == Counter(
        position for position in positions if position in expected
    )
    assert topic.read_ranges({}).isEmpty()


def test_replay_skips_payloads_in_files_after_end_time(spark, dataset_of):
    def make_messages(minutes):
        return [
            message(n + n % 2 * 900, record(), minute(n), msg_partition=n % 2)
            for n in minutes
        ]

    dataset = dataset_of(topic_messages=make_messages(range(10)))
    add_file(dataset.folder, "topic_messages", make_messages(range(10, 500)))
    replayed_df = read_time_range(dataset.topic(), minute(2), minute(8))
    assert count_rows_read_and_shuffled(spark, replayed_df.collect) == (10, 0)
    assert replayed_df.count() == 6


def test_replay_keeps_late_null_timestamp_and_duplicate_messages(dataset_of):
    times = [
        minute(0),
        minute(10),
        minute(-99_999),
        None,
        minute(19),
        minute(20),
        minute(15),
        None,
    ]
    rows = [message(offset, None, timestamp) for offset, timestamp in enumerate(times)]
    topic = dataset_of(topic_messages=rows * 2).topic()
    replayed_df = read_time_range(topic, minute(10), minute(20))
    assert sorted(row.msg_offset for row in replayed_df.collect()) == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]
    assert read_time_range(topic, minute(20), minute(10)).isEmpty()


def test_replay_replaces_previous_output(spark, dataset_of, tmp_path):
    rows = [
        message(offset, record(), minute(m))
        for offset, m in enumerate([0, 10, 5, 20, 15])
    ]
    topic = dataset_of(topic_messages=rows).topic()
    replay(topic, minute(0), minute(99), str(tmp_path))
    replay(topic, minute(10), minute(20), str(tmp_path))
    stored_df = ParquetTable(spark, str(tmp_path)).read()
    assert sorted(row.msg_offset for row in stored_df.collect()) == [1, 2]


def test_unrecoverable_messages_are_quarantined_with_raw_payloads(
    spark, dataset_of, tmp_path
):
    # Synthetic payloads. The dotted capital I is non-ASCII, so that key does not match "email".
    payloads = [
        record(),
        {"email": None, "EMAIL": "x"},
        {"EMAİL": "x"},
        b"\xff",
        None,
        [{"a": 1}],
    ]
    rows = [message(offset, payload) for offset, payload in enumerate(payloads)]
    retry_topic = FolderTopic(spark, str(tmp_path / "retry"))
    quarantine_table = ParquetTable(spark, str(tmp_path / "aside"))
    recover(
        dataset_of(topic_messages=rows).topic().read(), retry_topic, quarantine_table
    )
    assert retry_topic.read().count() == 1
    quarantined = dict(
        quarantine_table.read().select("msg_offset", "msg_value").collect()
    )
    assert quarantined == {row["msg_offset"]: row["msg_value"] for row in rows[2:]}


def test_archive_matches_source_topic_after_restarts(
    spark, dataset_of, awkward_feed, tmp_path
):
    rows = awkward_feed["topic_messages"]
    dataset = dataset_of(topic_messages=rows[::2])
    path = tmp_path / "archive"
    run = StreamRun(str(tmp_path / "checkpoint"))
    for new_rows in ([], rows[1::2]):
        add_file(dataset.folder, "topic_messages", new_rows)
        start_archiving(dataset.topic(name=None), str(path), run).awaitTermination()

    archived_df = FolderTopic(spark, str(path), name=None).read()
    assert Counter(archived_df.collect()) == Counter(
        dataset.topic(name=None).read().collect()
    )
    assert (path / "topic_name=user_data" / "utc_day=2024-09-18").is_dir()

    table = record_table(spark, str(tmp_path / "records"))
    reingest_run = StreamRun(str(tmp_path / "again"))
    start_append(FolderTopic(spark, str(path)), table, reingest_run).awaitTermination()
    assert table.read().count() == dataset.topic().read().count()
