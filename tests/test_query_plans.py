"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from rosterflow.catalog import jobs
from rosterflow.operators.messages import decode_keyed
from rosterflow.operators.responses import flatten, valid_profiles
from rosterflow.plans.serving.rebuilds import table_as_of
from rosterflow.plans.topic.replay import read_time_range
from rosterflow.sources.dataset import Dataset
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import record_table, start_takeover
from rosterflow.workspace import stage
from tests.feeds import START, minute


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(query):
        query.explain()
        return capsys.readouterr().out

    return explain


def test_parsing_runs_once_in_jvm_without_shuffle(spark, large_dir, plan_of):
    dataset = Dataset(spark, large_dir)
    records = decode_keyed(dataset.topic().read()).filter(
        "city = 'Lyon' AND postcode > 0"
    )
    profiles = flatten(valid_profiles(dataset.responses()))
    # The parse with only an ``unparsed`` field is the syntax check, run only on invalid payloads.
    # A parse into a single variant field is a second pass, run only on non-finite coordinates.
    for df, expected_fields in (
        (records, ["full_name", "unparsed"]),
        (profiles, ["results"]),
    ):
        plan = plan_of(df)
        assert (
            re.findall(r"from_json\(StructField\((\w+),(?!VariantType)", plan)
            == expected_fields
        )
        assert not re.search("Exchange|Python|Filter.*from_json", plan)


def test_topic_and_time_filters_are_pushed_down(spark, tiny_dir, plan_of):
    dataset = Dataset(spark, tiny_dir)
    plan = plan_of(table_as_of(dataset.archive(), dataset.topic().read(), START))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    for condition in (
        "EqualTo(topic,user_data)",
        "LessThan(msg_timestamp",
        "LessThan(sent_at",
    ):
        assert condition in pushed_filters
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "Window" not in plan
    )


def test_replay_pushes_down_both_offset_bounds(spark, tiny_dir, plan_of):
    plan = plan_of(
        read_time_range(Dataset(spark, tiny_dir).topic(), START, minute(600))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset.*LessThan\(msg_offset", plan
    )
    assert "Join" not in plan


def test_many_offset_ranges_are_bisected_and_pushed_down(
    spark, tiny_dir, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", "20000")
    ranges = {partition: (partition, 1000 + partition) for partition in range(64)}
    plan = plan_of(Dataset(spark, tiny_dir).topic().read_ranges(ranges))
    pushed_filters = re.search(r"PushedFilters: \[.*?\]", plan)[0]
    split_points = re.findall(r"LessThan\(msg_partition,(\d+)\)", pushed_filters)
    assert list(map(int, split_points)) == [32, 16, 8, 24, 48, 40, 56]
    for start, end in ranges.values():
        assert f"GreaterThanOrEqual(msg_offset,{start})" in pushed_filters
        assert f"LessThan(msg_offset,{end})" in pushed_filters


def test_takeover_pushes_down_starting_offsets(spark, tiny_dir, tmp_path, plan_of):
    dataset = Dataset(spark, tiny_dir)
    table = record_table(spark, str(tmp_path / "table"))
    run = StreamRun(str(tmp_path / "run"))
    stream = start_takeover(dataset.topic(), dataset.offset_log(), table, run)
    stream.awaitTermination()
    plan = plan_of(stream)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset", plan)
    assert "Join" not in plan


@pytest.mark.parametrize("name", ["consumer_lag", "consumption_audit"])
def test_offset_audits_read_no_payloads_and_use_only_equi_joins(
    spark, tiny_dir, plan_of, name
):
    assert not re.search(
        "msg_value|Cartesian|NestedLoop", plan_of(jobs()[name](spark, tiny_dir))
    )


def test_aqe_splits_skewed_join_with_staged_aggregate(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id < 70000, 0, id) AS key", "id"
    )
    joined = df.join(stage(df.groupBy("key").count()), "key", "left")
    summary = joined.agg(F.max("id"), F.max("count"))
    summary.collect()
    assert "skew=true" in plan_of(summary)
