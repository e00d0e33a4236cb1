"""Check that streams match batch results regardless of arrival order, batching, restarts and retries."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridlake.schema import SILVER_COLUMNS
from gridlake.sources.datasets import stream_dataset
from gridlake.streaming import layers, monitors, notices
from tests import samples
from tests.comparing import assert_matches_sql, collect_rows
from tests.samples import add_to_dataset, corrupt_files, make_notice, make_reading

INPUTS = {
    "raw_readings": samples.edge_case_bronze(seed=3),
    "reading_history": samples.edge_case_history(seed=3),
    "file_notices": samples.edge_case_notices(),
}
STREAMS = {
    "stream_silver_upsert": (layers.follow_bronze, "raw_readings", "readings"),
    "stream_latest_reading": (
        monitors.track_latest_readings,
        "raw_readings",
        "latest_readings",
    ),
    "stream_monthly_summary": (
        layers.track_monthly_summary,
        "reading_history",
        "monthly",
    ),
    "stream_shedding_incidents": (
        monitors.track_incidents,
        "reading_history",
        "incidents",
    ),
    "stream_supply_gap_alerts": (
        monitors.track_supply_gaps,
        "reading_history",
        "alerts",
    ),
    "stream_file_once": (notices.track_file_names, "file_notices", "file_names"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_equals_batch_across_restarts_and_retries(
    spark, lake, tmp_path, stop_once, name
):
    stream_fn, dataset, table_name = STREAMS[name]
    table = getattr(lake, table_name)
    data_dir = tmp_path / "data"

    def run_stream() -> None:
        stream_fn(lake, stream_dataset(spark, str(data_dir), dataset))

    for batch_index in range(3):
        add_to_dataset(data_dir, dataset, INPUTS[dataset][batch_index::3])
        if batch_index:
            stop_once(table, "replace_partitions", after=batch_index == 1)
            with pytest.raises(StreamingQueryException, match="on purpose"):
                run_stream()
        run_stream()
    run_stream()
    actual_df = (
        table.read().select(*SILVER_COLUMNS) if table is lake.readings else table.read()
    )
    assert_matches_sql(actual_df.drop("merged_by"), name, data_dir)


def feed(stream_fn, lake, tmp_path, rows) -> None:
    add_to_dataset(tmp_path, "reading_history", rows)
    stream_fn(lake, stream_dataset(lake.spark, str(tmp_path), "reading_history"))


def test_late_reading_merges_incidents_across_month_boundary(lake, tmp_path):
    initial_rows = [
        make_reading(ts, load_shedding=1.0)
        for ts in ("2024-01-31 22:00", "2024-02-01 04:00")
    ]
    feed(monitors.track_incidents, lake, tmp_path, initial_rows)
    assert lake.incidents.read().count() == 2
    feed(
        monitors.track_incidents,
        lake,
        tmp_path,
        [make_reading("2024-02-01 01:00", load_shedding=5.0)],
    )
    incidents_df = lake.incidents.read().select("reading_count", "total_shedding_mwh")
    assert collect_rows(incidents_df) == [(3, 7.0)]


def test_batch_reads_only_month_partitions_with_mergeable_incidents(lake, tmp_path):
    january_to_march = (
        datetime(2024, 1, 30) + timedelta(hours=3 * step) for step in range(265)
    )
    timestamps = ["2023-12-05", *january_to_march]
    feed(
        monitors.track_incidents,
        lake,
        tmp_path,
        [make_reading(ts, load_shedding=1.0) for ts in timestamps],
    )
    corrupt_files(tmp_path.glob("lake/*/shedding_incidents/yyyymm=202312/*.parquet"))
    feed(
        monitors.track_incidents,
        lake,
        tmp_path,
        [make_reading("2024-03-03 01:00", load_shedding=1.0)],
    )
    incidents_df = lake.incidents.read_partitions([202401, 202402, 202403])
    assert collect_rows(incidents_df.select("reading_count")) == [(266,)]


def test_notice_deduplication_prunes_other_month_partitions(spark, lake, tmp_path):
    def process_notice(notice_id: int, month: int) -> None:
        notice = make_notice(notice_id, "a.csv") | {
            "published_at": datetime(2024, month, 1)
        }
        add_to_dataset(tmp_path, "file_notices", [notice])
        notices.track_file_names(
            lake, stream_dataset(spark, str(tmp_path), "file_notices")
        )

    process_notice(1, month=1)
    corrupt_files(tmp_path.glob("lake/*/seen_notices/*/*/*.parquet"))
    for _ in range(2):
        process_notice(2, month=2)
    assert collect_rows(
        lake.file_names.read().select("first_notice_id", "notice_count")
    ) == [(1, 2)]


def test_late_reading_retracts_the_only_alert_in_a_month(lake, tmp_path):
    for timestamp, generation, expected_count in [
        ("2024-01-01 10:30", 90.0, 1),
        ("2024-01-01 10:00", 100.0, 0),
    ]:
        rows = [make_reading(timestamp, demand_mw=100.0, generation_mw=generation)]
        feed(monitors.track_supply_gaps, lake, tmp_path, rows)
        assert lake.alerts.read().count() == expected_count


def test_alerts_for_other_days_are_preserved(lake, tmp_path):
    for timestamp in ("2024-01-10 23:00", "2024-01-12 00:00", "2024-01-11 12:00"):
        rows = [make_reading(timestamp, demand_mw=100.0, generation_mw=90.0)]
        feed(monitors.track_supply_gaps, lake, tmp_path, rows)
    assert lake.alerts.read().count() == 3


def test_processing_time_trigger_picks_up_new_rows(spark, lake, tmp_path):
    add_to_dataset(
        tmp_path, "reading_history", [make_reading("2024-01-01", demand_mw=1.0)]
    )
    readings_df = stream_dataset(spark, str(tmp_path), "reading_history")
    query = layers.track_monthly_summary(lake, readings_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_to_dataset(
            tmp_path, "reading_history", [make_reading("2024-01-02", demand_mw=2.0)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.monthly.read().first().avg_demand_mw == 1.5


def test_new_reading_rewrites_one_partition_of_latest_readings(spark, lake, tmp_path):
    def ingest_and_list_files(rows: list[dict]) -> set[str]:
        add_to_dataset(tmp_path, "raw_readings", rows)
        monitors.track_latest_readings(
            lake, stream_dataset(spark, str(tmp_path), "raw_readings")
        )
        return set(lake.latest_readings.read().inputFiles())

    base_row = INPUTS["raw_readings"][0]
    files_before = ingest_and_list_files(
        [base_row | {"seq": grid_id, "grid_id": grid_id} for grid_id in range(40)]
    )
    files_after = ingest_and_list_files([base_row | {"seq": 40, "grid_id": 7}])
    assert len(files_before) > 8
    assert len(files_before - files_after) == len(files_after - files_before) == 1
    assert lake.latest_readings.read().count() == 40
