"""Tests for Parquet tables and working directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterflow.sources import tables
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.folders import Folder
from rosterflow.sources.tables import KeyedTable, ParquetTable
from rosterflow.workspace import shared_root, stage, staging_area, work_folder


def ids(df):
    return sorted(row.id for row in df.collect())


def test_labelled_writes_are_idempotent(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    for label in ("first", "first", "second", None, None):
        table.write(spark.range(1), label)
    assert ids(table.read()) == [0] * 4
    assert ids(table.written("first")) == [0]


def test_failed_write_commits_no_rows(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7, "boom").isNull()
    )
    with pytest.raises(Exception, match="boom"):
        table.write(failing_df, "batch")
    assert ids(table.read()) == []
    table.write(spark.range(2), "batch")
    assert ids(table.read()) == [0, 1]


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = ParquetTable(spark, str(tmp_path))
    table.write(spark.range(3))
    original_df = table.read()
    table.replace(original_df.filter("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert ids(original_df) == [0, 1, 2]
    assert len(table.superseded_paths()) == 1
    assert (tmp_path / "notes.txt").exists()


def test_timestamps_are_written_with_min_max_statistics_for_lookups(spark, tmp_path):
    original_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    timestamps_df = spark.range(1, numPartitions=1).select(
        F.timestamp_seconds("id").alias("time")
    )
    ParquetTable(spark, str(tmp_path)).write(timestamps_df)
    (file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == original_type


def test_write_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        ParquetTable(spark, str(tmp_path)).write(spark.range(1), "../elsewhere")


def test_compaction_preserves_rows_and_limits_segment_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 3)
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, writes bigint",
        lambda df: df.groupBy("id").agg(F.sum("writes").alias("writes")),
    )
    for batch_id in range(1, 12):
        batch_df = spark.range(batch_id, numPartitions=1).withColumn("writes", F.lit(1))
        table.write(batch_df, f"b{batch_id}")
    assert dict(table.read().collect()) == {key: 11 - key for key in range(11)}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    keys_df = spark.range(9, 20)
    assert dict(table.lookup(keys_df, before="b11").collect()) == {9: 1}
    assert dict(table.lookup(keys_df, before="unwritten").collect()) == {9: 2, 10: 1}


def test_concurrent_write_is_detected(spark, tmp_path, monkeypatch):
    table, concurrent_writer = (ParquetTable(spark, str(tmp_path)) for _ in range(2))

    def write_with_concurrent_commit(*args):
        monkeypatch.undo()
        tables.write_files(*args)
        concurrent_writer.write(spark.range(5, 6))

    monkeypatch.setattr(tables, "write_files", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        table.write(spark.range(1))
    assert ids(table.read()) == [5]


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="topic_messages"):
        Dataset(spark, str(tmp_path)).topic()


def test_workspace_uses_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_folder(spark, "job").startswith(root)
    assert all(root in file for file in stage(spark.range(1)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_staging_area_removes_only_its_own_tables(spark, tmp_path):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(root.iterdir())
    with staging_area(spark) as stage_step:
        assert ids(stage_step(spark.range(2))) == [0, 1]
    assert set(root.iterdir()) == paths_before
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()
