"""Tests for table storage: overwrites, upserts, compaction and scratch space."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit

from gridlake.runtime import (
    run_concurrently,
    new_scratch_path,
    clone_session,
    snapshot,
    temporary_snapshots,
)
from gridlake.sources import tables
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.layouts import UNPARTITIONED, TableLayout
from gridlake.sources.marks import HighWaterMarks
from tests.comparing import assert_same_rows
from tests.samples import make_df, make_reading

HASH_LAYOUT = TableLayout.by_hash("id", 3)


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED, HASH_LAYOUT], ids=["plain", "partitioned"]
)
def test_overwrite_replaces_rows_and_schema_atomically(spark, lake, layout):
    table = lake.gold.table("numbers", layout)
    table.overwrite(spark.range(9).withColumn("old", lit(1)))
    failing_df = spark.range(4).withColumn(
        "new", expr("IF(id = 3, raise_error('bad row'), 1)")
    )
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(failing_df)
    assert table.read().count() == 9

    table.overwrite(table.read().filter("id = 1").select("id", lit("x").alias("new")))
    table.append(spark.range(1, 3))
    assert_same_rows(table.read(), [(1, "x"), (1, None), (2, None)])
    assert not lake.gold.table("numbers_draft").exists()


def test_staging_table_is_not_promoted_when_precondition_fails(spark, lake):
    table = lake.gold.table("numbers")
    with pytest.raises(ZeroDivisionError):
        table.overwrite(spark.range(2), only_after=lambda: 1 / 0)
    table.recover()
    assert not table.exists()


def test_overwrite_interrupted_during_table_swap_is_recovered(spark, lake, stop_once):
    table = lake.gold.table("numbers", HASH_LAYOUT)
    table.overwrite(spark.range(2))
    stop_once(table, "_adopt_draft")
    with pytest.raises(RuntimeError, match="on purpose"):
        table.overwrite(spark.range(5))
    table.upsert(spark.range(4, 7), ["id"])
    assert_same_rows(table.read(), spark.range(7))


def test_layer_name_conflict_across_roots_raises_and_preserves_data(spark, tmp_path):
    owner_lake, conflicting_lake = (
        Lakehouse(spark, str(tmp_path / root), "shared_") for root in ("a b%", "c")
    )
    owner_lake.daily_shapes.append(spark.range(3))
    with pytest.raises(ValueError, match="prefix"):
        Lakehouse(spark, str(tmp_path / "c"), "shared_")
    with pytest.raises(ValueError, match="prefix"):
        conflicting_lake.gold.recreate()
    assert (
        Lakehouse(spark, f"{tmp_path}/a b%/", "shared_").daily_shapes.read().count()
        == 3
    )


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark, lake):
    table = lake.live.table("numbers", HASH_LAYOUT)
    table.upsert(spark.range(6).withColumn("version", lit(1)), ["id"])
    for _ in range(2):
        table.upsert(spark.range(5, 9).withColumn("version", lit(2)), ["id"])
    assert_same_rows(table.read(), [(row_id, 1 + (row_id >= 5)) for row_id in range(9)])


def test_large_cluster_writes_each_grid_month_to_single_file(
    spark, lake, monkeypatch, setting
):
    monkeypatch.setattr(tables, "parallelism", lambda _: 4 * tables.CORES_PER_SLICE)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        make_reading(f"2024-01-0{day}", grid_id=grid_id)
        for day in (1, 2, 3)
        for grid_id in range(20)
    ]
    lake.readings.overwrite(make_df(spark, "reading_history", rows))
    grid_files_df = (
        lake.readings.stored().select("grid_id", "_metadata.file_name").distinct()
    )
    assert grid_files_df.count() == 20 and len(lake.readings.read().inputFiles()) > 1


def test_high_water_marks_never_decrease(spark, tmp_path):
    marks = HighWaterMarks(spark, str(tmp_path / "marks"))
    assert marks.read() == {}
    for values in ({"a": 9, "b": -3}, {"a": 10, "b": -4}, {"a": 2}):
        marks.raise_to(values)
    assert marks.read() == {"a": 10, "b": -3}


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "test")


def test_cloned_session_inherits_modifiable_config(spark, setting):
    SparkSession.builder.config("spark.task.maxFailures", "7").getOrCreate()
    setting("spark.sql.shuffle.partitions", "3")
    cloned_session = clone_session(spark, {"spark.gridlake.example": "1"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [
        s.conf.get("spark.gridlake.example", None) for s in (cloned_session, spark)
    ] == ["1", None]


def test_only_snapshots_created_in_context_are_deleted_on_exit(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    persistent_paths = get_input_paths(snapshot(spark.range(3)))
    with temporary_snapshots(spark):
        (temporary_paths,) = run_concurrently(
            spark, lambda: get_input_paths(snapshot(spark.range(3)))
        )
        assert all(path.exists() for path in temporary_paths)
    assert all(path.exists() for path in persistent_paths)
    assert not any(path.exists() for path in temporary_paths)
