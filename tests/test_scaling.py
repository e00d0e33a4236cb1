"""Tests for large-group code paths and the physical plan properties that keep work distributed."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import runtime
from gridlake.analytics.demand import duration_curve
from gridlake.operators.cleaning import clean_readings
from gridlake.operators.prefix import with_chunks, with_prefix_sum
from gridlake.operators.resample import TIME_BUCKET_HOURS, with_previous_hour
from gridlake.quality.series import outliers
from gridlake.queries import quality, reports
from gridlake.sources.datasets import raw_readings, reading_history
from gridlake.sources.layouts import Days
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import add_to_dataset, edge_case_history

REPORTS = [
    report
    for module in (quality, reports)
    for report in vars(module).values()
    if getattr(report, "__module__", None) == module.__name__
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_task_rows", [0, 100])
@pytest.mark.parametrize(
    ("name", "report"),
    [("reading_outliers", outliers), ("load_duration_curve", duration_curve)],
)
def test_oversized_groups_produce_exact_results(
    spark, tmp_path, name, report, max_task_rows
):
    add_to_dataset(tmp_path, "reading_history", edge_case_history(seed=8))
    readings_df = reading_history(spark, str(tmp_path))
    assert_matches_sql(report(readings_df, max_task_rows=max_task_rows), name, tmp_path)


def test_chunks_are_balanced_when_sort_key_is_sparse(spark):
    sparse_df = spark.range(20_000).selectExpr(
        "id", "id * id * id * id AS seq", "1 AS one"
    )
    chunked_df = with_chunks(sparse_df, "seq")
    assert (
        chunked_df.groupBy("chunk").count().agg(F.max("count")).first()[0] < 20_000 / 16
    )
    assert (
        with_prefix_sum(chunked_df, [], "seq", "one", "before")
        .where("before <> id")
        .isEmpty()
    )


@pytest.mark.parametrize("reach", [1, 7])
def test_previous_hour_lookup_crosses_time_buckets(spark, reach):
    boundaries = range(-TIME_BUCKET_HOURS, 3 * TIME_BUCKET_HOURS, TIME_BUCKET_HOURS)
    hours = [
        boundary + offset
        for boundary, lag in zip(boundaries, (1, 2, 7, 8))
        for offset in (-lag, 0, 1, 8)
    ]
    hourly_df = spark.createDataFrame(
        [(1, hour) for hour in hours], "grid_id long, hour int"
    )
    expected = [
        (
            1,
            hour,
            max(
                (candidate for candidate in hours if 0 < hour - candidate <= reach),
                default=None,
            ),
        )
        for hour in hours
    ]
    assert_same_rows(
        with_previous_hour(hourly_df, {"previous": "hour"}, reach), expected
    )


def test_single_day_scan_skips_most_of_month_partition(spark, lake):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, id DIV 10) AS datetime"
    )
    lake.readings.overwrite(
        spark.range(400_000).selectExpr("id % 10 AS grid_id", timestamp_expr)
    )
    day_df = lake.readings.read_days(Days.between(date(2024, 1, 9), date(2024, 1, 9)))
    assert len(day_df.collect()) == 10 * 24 * 60
    scan = day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 400_000 / 8


def test_duplicates_are_dropped_before_shuffle(spark, data_root):
    plan = get_physical_plan(
        clean_readings(raw_readings(spark, str(data_root / "sf0.001")))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_run_in_jvm_and_use_equi_joins(
    spark, data_root, setting, monkeypatch, report
):
    """Check the physical plan when both sides of every join are too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
    plan = get_physical_plan(report(spark, str(data_root / "sf0.001")))
    assert not re.search(r"Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert ("Broadcast" in plan) == (report is reports.coincident_peak)
    assert not re.search(r"Sort[^\n]*\n[^\n]*Exchange SinglePartition", plan)


def test_reports_prune_unused_columns(spark, data_root):
    plan = get_physical_plan(
        reports.shedding_episodes(spark, str(data_root / "sf0.001"))
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<grid_id:bigint,datetime:timestamp_ntz,load_shedding:double>"
    ]
